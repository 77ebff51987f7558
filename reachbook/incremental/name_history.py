"""Name history per phone number (SCD Type 2), including corrections that the report discards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from reachbook.errors import InputError
from reachbook.operators.columns import union_by_name, drop_null_rows
from reachbook.operators.running import with_running_aggregates, with_range_block
from reachbook.schemas import IMPORT_ORDER
from reachbook.sinks.store import Store, Table, ExactKeyFilter
from reachbook.workspace import materialize

NAME_HISTORY = Table(
    "name_history",
    "phone_number string, version_no bigint, name string, listings bigint, from_file_no bigint, "
    "from_line_no bigint, to_file_no bigint",
    key=("phone_number", "version_no"),
    bucket_by="phone_number",
)
_FILES = Table("name_history_files", "file_no bigint")


def merge_name_history(store: Store, batch_id: str, imports: DataFrame) -> None:
    """Extend, close and insert versions in ``NAME_HISTORY``, one per consecutive run of a name.

    A batch must contain whole files. Already merged files are skipped; new ones must follow them.
    """
    if store.has_applied(batch_id):
        return
    with store.delivery(batch_id) as txn:
        imports = _filter_new_files(imports, txn.read(_FILES))
        valid_imports = drop_null_rows(imports, "phone_number", "name")
        history = txn.read(
            NAME_HISTORY, ExactKeyFilter(valid_imports.select("phone_number"))
        )
        txn.write(
            {
                NAME_HISTORY: _extend_versions(
                    history.filter("to_file_no IS NULL"), valid_imports
                ),
                _FILES: imports.select("file_no").distinct(),
            }
        )


def _filter_new_files(imports: DataFrame, merged_files: DataFrame) -> DataFrame:
    (high_watermark,) = merged_files.agg(F.max("file_no")).first()
    if high_watermark is None:
        return imports
    earlier_files = (
        imports.filter(col("file_no") <= high_watermark).select("file_no").distinct()
    )
    if late_file := earlier_files.join(merged_files, "file_no", "anti").first():
        raise InputError(
            f"import file {late_file.file_no} arrives after file {high_watermark}"
        )
    return imports.filter(col("file_no") > high_watermark)


def _extend_versions(current_versions: DataFrame, imports: DataFrame) -> DataFrame:
    """Apply new import rows and return the updated current versions plus any new versions.

    Each current version is treated as its first import row, carrying its count and version number.
    """
    phone_key = ["phone_number"]
    df = union_by_name(
        [
            current_versions.selectExpr(
                *phone_key,
                "name",
                "from_file_no AS file_no",
                "from_line_no AS line_no",
                "listings",
                "version_no AS step",
            ),
            imports.selectExpr(
                *phone_key, "name", *IMPORT_ORDER, "1L AS listings", "1L AS step"
            ),
        ]
    )
    df = with_range_block(df, [*phone_key, *IMPORT_ORDER], "block")
    block = col("block")
    lag_agg = {"previous": (F.max, struct(*IMPORT_ORDER, "name"))}
    df = with_running_aggregates(
        df, phone_key, IMPORT_ORDER, lag_agg, block, include_current=False
    )
    version_agg = {"version_no": (F.sum, expr("if(name <=> previous.name, 0, step)"))}
    first_position = F.min(struct(*IMPORT_ORDER))
    versions = (
        with_running_aggregates(df, phone_key, IMPORT_ORDER, version_agg, block)
        .groupBy(*NAME_HISTORY.key, "name")
        .agg(
            F.sum("listings").alias("listings"),
            first_position["file_no"].alias("from_file_no"),
            first_position["line_no"].alias("from_line_no"),
        )
    )
    versions = materialize(versions, "name-versions")
    version_ends = versions.selectExpr(
        *phone_key, "version_no - 1 AS version_no", "from_file_no AS to_file_no"
    )
    return versions.join(version_ends, list(NAME_HISTORY.key), "left")
