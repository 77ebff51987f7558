"""Jobs that validate, load and clean the inputs in a data directory.

Load jobs write their tables to ``output``, which defaults to a new shared scratch path.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reachbook.ingest import cleaning, exports, loading
from reachbook.sinks.store import Store
from reachbook.sources.pieces import file_metadata, read_file_chunks
from reachbook.sources.tables import read_outreach, read_table
from reachbook.sources.typed import profile_columns
from reachbook.workspace import materialize, new_scratch_path, write_table


def export_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file and report the reason for any failure."""
    return exports.check_files(
        read_file_chunks(read_table(spark, data_dir, "export_files"))
    )


def infer_export_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile each export column's type and value range, and write a table of unusable files."""
    files = read_table(spark, data_dir, "export_files")
    chunks = materialize(read_file_chunks(files, mark_dates=True), "pieces")
    validated = exports.with_verdict(chunks)
    unusable_files = (
        file_metadata(validated)
        .filter(~exports.is_readable())
        .select(*exports.FILE_COLUMNS)
    )
    write_table(
        unusable_files,
        f"{output or new_scratch_path(spark, 'export-types')}/unusable_files",
    )
    return profile_columns(
        validated.filter(exports.is_readable()).select(*chunks.columns)
    )


def clean_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the inputs with normalized phones, ids and statuses, and return the report diff."""
    raw_inputs = read_outreach(spark, data_dir)
    cleaned_inputs = cleaning.store_cleaned(
        raw_inputs, output or new_scratch_path(spark, "cleaned")
    )
    return cleaning.report_changes(raw_inputs, cleaned_inputs)


def import_roster_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union each run's import files into a roster, and write it with a table of unusable files."""
    output = output or new_scratch_path(spark, "rosters")
    chunks = read_file_chunks(read_table(spark, data_dir, "export_files"))
    roster, unusable_files = exports.import_rosters(chunks)
    write_table(unusable_files, f"{output}/unusable_files")
    return write_table(roster, f"{output}/roster")


def load_message_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load voice and SMS exports into typed tables, quarantining rows with invalid values."""
    return _load(spark, data_dir, output, ["voice", "sms"]).drop("run_id")


def load_payment_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load payment exports into a typed table, quarantining rows with invalid amounts."""
    return _load(spark, data_dir, output, ["payment"]).drop("run_id", "kind")


def _load(
    spark: SparkSession, data_dir: str, output: str | None, kinds: list[str]
) -> DataFrame:
    store = Store(spark, output or new_scratch_path(spark, "loaded"))
    loading.load_typed(
        store, uuid4().hex, read_table(spark, data_dir, "export_files"), kinds
    )
    return loading.read_loaded_rows(store, kinds)
