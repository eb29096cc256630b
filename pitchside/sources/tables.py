"""Reading the raw input tables of the warehouse from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs, one Parquet dataset each.
FEED_LINES = "feed_lines"
CLUB_LIST = "club_list"
SEASON_LIST = "season_list"
HONOURS = "honours"
CAREER_SCORERS = "career_scorers"
SEASON_SCORERS = "season_scorers"
SQUAD_ENTRIES = "squad_entries"
ALL_TABLES = (FEED_LINES, CLUB_LIST, SEASON_LIST, HONOURS, CAREER_SCORERS, SEASON_SCORERS, SQUAD_ENTRIES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether an optional input is present (scorer and honours lists may be absent)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))
