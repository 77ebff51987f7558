"""Write CSV files that spreadsheets read back unchanged.

Files are UTF-8 with a header. Nulls are written as empty cells, leading and trailing whitespace is
preserved, and quotes inside a quoted cell are doubled. Arrays and maps are serialized as JSON.
Reading the part files in name order preserves row order.
"""

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, to_json

from reachbook.errors import InputError
from reachbook.filesystem import Location
from reachbook.workspace import new_scratch_path

_PREVIOUS_OUTPUT_PATTERN = re.compile(r"/(part-[^/]*\.csv|_SUCCESS|_temporary)\Z")
_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "partitionOverwriteMode": "dynamic",
}
# On a local filesystem Hadoop writes a hidden checksum file per file, and without its native
# library it spawns a process for each file it creates. With many small folders, this dominates.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a folder of CSV part files, or with a single file merged from them.

    An existing folder is overwritten only if it contains nothing but output from a previous write.
    """
    spark = df.sparkSession
    target = Location(spark, path)
    if single_file:
        if target.is_folder():
            raise InputError(f"{path} is a folder and will not be replaced by a file")
        staging_dir = new_scratch_path(spark, "csv-parts")
        _writer(df).csv(staging_dir)
        parts = [
            part
            for part in Location(spark, staging_dir).children()
            if part.endswith(".csv")
        ]
        Location(spark, f"{staging_dir}/header").publish(
            ",".join(map(_quote_header, df.columns)) + "\n"
        )
        target.assemble([f"{staging_dir}/header", *parts])
    elif target.is_file() or not all(
        map(_PREVIOUS_OUTPUT_PATTERN.search, target.children())
    ):
        raise InputError(
            f"{path} is not a folder of CSV parts and will not be replaced by one"
        )
    else:
        _writer(df).csv(path, header=True)


def sink_csv_folders(df: DataFrame, path: str, partitions_df: DataFrame) -> None:
    """Overwrite the partitions of ``path`` listed in ``partitions_df``, leaving the rest untouched.

    ``partitions_df`` has a single column, which must also be the leading sort column of ``df``.
    A partition with no rows in ``df`` gets a header-only file.
    """
    (partition_col,) = partitions_df.columns

    def write_partitions(output_df: DataFrame, header: bool) -> None:
        writer = _writer(output_df).options(**_WITHOUT_CHECKSUM_FILES)
        writer.partitionBy(partition_col).csv(path, header=header)

    write_partitions(df, header=True)
    headers = [
        lit(column).alias(column) for column in df.columns if column != partition_col
    ]
    empty_partitions_df = partitions_df.join(
        df.select(partition_col).distinct(), partition_col, "anti"
    )
    write_partitions(empty_partitions_df.select(partition_col, *headers), header=False)


def _writer(df: DataFrame) -> DataFrameWriter:
    nested_columns = [name for name, data_type in df.dtypes if data_type.endswith(">")]
    serialized_df = df.withColumns({name: to_json(name) for name in nested_columns})
    return serialized_df.write.mode("overwrite").options(**_OPTIONS)


def _quote_header(header: str) -> str:
    needs_quotes = any(character in header for character in ',"\r\n')
    return '"' + header.replace('"', '""') + '"' if needs_quotes else header
