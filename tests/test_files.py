"""Tests for writing and concatenating files."""

import pytest

from reachbook.errors import InputError
from reachbook.filesystem import Location
from reachbook.sinks.csv_files import sink_csv, sink_csv_folders
from tests.support.compare import make_df


@pytest.fixture
def file_system_that_concatenates(spark):
    """Use Hadoop's RawLocalFileSystem, which supports the same concat API as HDFS."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    overrides = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for name, value in overrides.items():
        hadoop_conf.set(name, value)
    yield
    for name in overrides:
        hadoop_conf.unset(name)


def assemble_csv_text(spark, directory):
    contents = {"head": "a\n", "empty": "", "rows é": "1\n2\n", "more": "3\n"}
    for name, content in contents.items():
        (directory / name).write_text(content)
    target = directory / "new folder" / "whole.csv"
    Location(spark, str(target)).assemble([str(directory / name) for name in contents])
    return target.read_text()


def test_part_files_are_concatenated_by_executors(spark, tmp_path):
    assert assemble_csv_text(spark, tmp_path) == "a\n1\n2\n3\n"


def test_part_files_are_concatenated_by_file_system(
    spark, tmp_path, file_system_that_concatenates
):
    assert assemble_csv_text(spark, tmp_path) == "a\n1\n2\n3\n"


def test_csv_sink_escapes_headers_and_serializes_arrays(spark, tmp_path):
    df = make_df(spark, 'tags array<string>, `a,"b"` string', [(["x"], " y ")])
    sink_csv(df, str(tmp_path / "one.csv"), single_file=True)
    assert (tmp_path / "one.csv").read_text() == 'tags,"a,""b"""\n"[""x""]", y \n'


@pytest.mark.parametrize(
    ("target", "single_file"), [("", False), ("", True), ("voice.csv", False)]
)
def test_csv_sink_does_not_overwrite_unrelated_files(
    spark, tmp_path, target, single_file
):
    (tmp_path / "voice.csv").write_text("an input")
    with pytest.raises(InputError, match="will not be replaced"):
        sink_csv(spark.range(1), str(tmp_path / target), single_file)
    assert (tmp_path / "voice.csv").read_text() == "an input"


def test_small_partitions_are_written_as_single_files(spark, tmp_path):
    df = make_df(spark, "run bigint, name string", [(0, "x")])
    runs = spark.range(2).toDF("run")
    sink_csv_folders(df, str(tmp_path), runs)
    assert [file.read_bytes() for file in sorted(tmp_path.glob("*/*"))] == [
        b"name\nx\n",
        b"name\n",
    ]
