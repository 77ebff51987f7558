"""Report runs: build a CSV report from a set of raw export files.

A run requires a valid file of each of the four kinds. Import files in an unsupported format are
skipped; any other invalid file fails the run, and no report is written for it.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    when,
    zeroifnull,
)

from reachbook.errors import InputError
from reachbook.functions.cells import normalize_amount
from reachbook.ingest.exports import FILE_FIELDS, Exports, unpack
from reachbook.operators.columns import require_columns
from reachbook.operators.joins import salted_lookup_join
from reachbook.plans.contacts import filter_reached
from reachbook.plans.delivery import write_report, write_report_folders
from reachbook.plans.report import EXACT_MATCH, Matching, combined_report
from reachbook.schemas import EXPORT_LAYOUTS
from reachbook.sinks.store import Store, Table
from reachbook.sources.listing import Paths
from reachbook.sources.paths import open_paths
from reachbook.sources.pieces import read_file_chunks
from reachbook.sources.tables import Outreach
from reachbook.workspace import materialize

log = logging.getLogger(__name__)

LEDGER = Table(
    "run_ledger",
    "run_id bigint, outcome string, files bigint, skipped_imports bigint, bad_files bigint, "
    "first_bad_file_id bigint, missing_kinds int, rows_read bigint",
)
UNUSED_FILES = Table("unused_files", FILE_FIELDS)

# Maximum number of files listed in an error or warning message.
_MAX_FILES_IN_MESSAGE = 20
_SKIPPED_IMPORT_FILTER = "kind = 'imports' AND verdict = 'unsupported'"


def run_report(
    spark: SparkSession,
    voice_path: str,
    sms_path: str,
    payment_path: str,
    import_paths: Paths,
    output_path: str,
    matching: Matching = EXACT_MATCH,
    single_file: bool = False,
) -> DataFrame:
    """Write the report for a single run to ``output_path`` and return its rows.

    ``import_paths`` is a sequence, or a DataFrame with ``position`` and ``path`` columns. For ids
    duplicated in the import files, the first occurrence is used. If no import file has a ``name``
    column, names come from the voice file. Raises ``InputError``, identifying the file or column,
    if the inputs are invalid.
    """
    paths = _concat_paths([voice_path, sms_path, payment_path], import_paths)
    chunks = open_paths(spark, paths).withColumns(
        {
            "run_id": lit(1),
            "kind": expr(
                "elt(int(least(file_id, 4)), 'voice', 'sms', 'payment', 'imports')"
            ),
        }
    )
    exports = unpack(chunks)
    _validate_exports(exports)
    outreach = _as_outreach(exports)
    if "imports" not in exports.kinds_with_names():
        outreach = outreach._replace(imports=outreach.imports.drop("name"))
    report = combined_report(outreach, matching)
    return write_report(report, output_path, single_file, matching.parse_times)


def write_run_reports(exports: Exports, output: str) -> DataFrame:
    """Write each valid run's report to ``output/run_id=<id>`` and return all written rows."""
    valid_runs = run_outcomes(exports).filter("outcome = 'written'").select("run_id")
    outreach = _as_outreach(exports)
    # Dropping a failed run's calls removes all its report rows, so the other inputs need no filter.
    calls = salted_lookup_join(
        filter_reached(outreach.calls), valid_runs, ["run_id"], "semi"
    )
    reports = combined_report(outreach._replace(calls=calls), scope=["run_id"])
    reports = materialize(reports, "run-reports")
    write_report_folders(reports, output, valid_runs)
    return reports


def run_outcomes(exports: Exports) -> DataFrame:
    """Return one ledger row per run, with its validation outcome and any failure details."""
    is_valid = col("verdict") == "sound"
    is_skipped = expr(_SKIPPED_IMPORT_FILTER)
    is_bad = ~is_valid & ~is_skipped
    num_kinds = array_size(collect_set(when(is_valid, col("kind"))))
    runs = exports.files.groupBy("run_id").agg(
        count("*").alias("files"),
        count_if(is_skipped).alias("skipped_imports"),
        count_if(is_bad).alias("bad_files"),
        F.min(when(is_bad, col("file_id"))).alias("first_bad_file_id"),
        (len(EXPORT_LAYOUTS) - num_kinds).alias("missing_kinds"),
        F.sum("data_rows").alias("rows_read"),
    )
    is_valid_run = expr("bad_files = 0 AND missing_kinds = 0")
    return runs.withColumns(
        {
            "outcome": when(is_valid_run, "written").otherwise("failed"),
            "rows_read": when(is_valid_run, col("rows_read")),
        }
    )


def process_pending_runs(
    files: DataFrame,
    output: str,
    store: Store,
    runs_per_batch: int = 100_000,
    max_runs: float = math.inf,
) -> DataFrame:
    """Process the runs in ``files`` that are not yet in the ledger, and return the ledger.

    Runs are processed in batches, oldest first, and recorded once their reports are written.
    Resuming after reaching ``max_runs`` or after a crash reprocesses at most one batch.
    """
    while max_runs > 0:
        completed = store.read(LEDGER).select("run_id")
        pending = files.select("run_id").distinct().join(completed, "run_id", "anti")
        batch = pending.orderBy("run_id").limit(min(runs_per_batch, max_runs))
        num_runs, min_id, max_id = batch.agg(
            count("*"), F.min("run_id"), F.max("run_id")
        ).first()
        if not num_runs:
            break
        # The range predicate lets the scan skip file contents that belong to other batches.
        files_in_range = files.filter(col("run_id").between(min_id, max_id))
        exports = unpack(
            read_file_chunks(files_in_range.join(completed, "run_id", "anti"))
        )
        with store.delivery(f"runs-{min_id}-{max_id}") as txn:
            write_run_reports(exports, output)
            txn.write({LEDGER: run_outcomes(exports), UNUSED_FILES: exports.unsound()})
        log.info("Finished %d runs, from %d to %d", num_runs, min_id, max_id)
        max_runs -= num_runs
    return store.read(LEDGER)


def _concat_paths(leading_paths: Sequence[str], import_paths: Paths) -> Paths:
    if not isinstance(import_paths, DataFrame):
        return [*leading_paths, *import_paths]
    require_columns(import_paths, ["position", "path"], "the list of import files")
    (min_position,) = import_paths.agg(zeroifnull(F.min("position"))).first()
    leading_df = import_paths.sparkSession.tvf.posexplode(lit(leading_paths)).toDF(
        "position", "path"
    )
    paths_df = leading_df.union(
        import_paths.select(col("position") - min_position + len(leading_paths), "path")
    )
    return paths_df.withColumn("position", col("position") + 1)


def _validate_exports(exports: Exports) -> None:
    """Raise if any file is invalid, except unsupported imports, or if no import file is valid."""
    invalid_files = exports.unsound().withColumn(
        "skipped", expr(_SKIPPED_IMPORT_FILTER)
    )
    examples = invalid_files.orderBy("skipped", "file_id").take(_MAX_FILES_IN_MESSAGE)
    if errors := [
        f"{file.file_name} {file.problem}" for file in examples if not file.skipped
    ]:
        raise InputError("; ".join(errors))
    if examples:
        names = ", ".join(file.file_name for file in examples)
        log.warning(
            "Skipping %d import file(s) of no known format: %s",
            invalid_files.count(),
            names,
        )
    if exports.files.filter("kind = 'imports' AND verdict = 'sound'").isEmpty():
        raise InputError("the run has no CSV or XLSX import file")


def _as_outreach(exports: Exports) -> Outreach:
    """Build the four inputs, keeping values as strings and numbering rows by file, then line."""
    row_no = expr("CAST(file_id AS decimal(19,0)) * 1000000000000000BD + line_no")
    calls, texts, payments = (
        df.withColumn("row_no", row_no)
        for df in (
            exports.rows("voice", "name"),
            exports.rows("sms"),
            exports.rows("payment"),
        )
    )
    return Outreach(
        calls,
        texts,
        payments.withColumn("payment_amount", normalize_amount(col("payment_amount"))),
        exports.rows("imports").withColumnRenamed("file_id", "file_no"),
    )
