import tempfile

from pyspark.sql import functions as F

from pitchside.plans import jobs
from pitchside.streaming import ingest


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(spark, feed, landing, parts):
    """Write each group of whole source files as its own arrival file."""
    for p in parts:
        group = feed.where(F.abs(F.hash("file_path")) % 4 == p)
        group.coalesce(1).write.mode("overwrite").parquet(f"{landing}/arrival_{p}")


def test_stream_restarts_neither_lose_nor_repeat_rows(spark, small):
    feed = spark.read.parquet(f"{small}/feed_lines.parquet")
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, cp = f"{base}/landing", f"{base}/table", f"{base}/cp"
    land(spark, feed, landing, [2, 0])
    ingest.ingest_feed(spark, f"{landing}/*", table, cp, max_files_per_trigger=1)
    land(spark, feed, landing, [3, 1])
    ingest.ingest_feed(spark, f"{landing}/*", table, cp, max_files_per_trigger=1)
    again = ingest.ingest_feed(spark, f"{landing}/*", table, cp, max_files_per_trigger=1)
    assert rows(again) == rows(jobs.feed_staged_matches(spark, small).select(*again.columns))


def test_stream_standings_equal_batch_table(spark, small):
    feed = spark.read.parquet(f"{small}/feed_lines.parquet")
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{base}/landing"
    land(spark, feed, landing, [1, 3, 0, 2])
    wh = jobs.Warehouse(spark, small)
    table = ingest.maintain_standings(
        spark, f"{landing}/*", wh.team_seeded, wh.season_seeded, f"{base}/store", f"{base}/cp", max_files_per_trigger=1
    )
    assert rows(table) == rows(jobs.team_season_table(spark, small).select(*table.columns))
    dim = ingest.maintain_team_dimension(
        spark, f"{landing}/*", wh.team_seeded, f"{base}/dim", f"{base}/cp2", max_files_per_trigger=1
    )
    ext = jobs.team_dimension_extended(spark, small)
    assert sorted(r.team_name for r in dim.collect()) == sorted(r.team_name for r in ext.collect())
    appended = sorted(r.id_team for r in dim.where(F.col("seed_line").isNull()).collect())
    top = wh.team_seeded.agg(F.max("id_team")).first()[0]
    assert appended == list(range(top + 1, top + 1 + len(appended)))
