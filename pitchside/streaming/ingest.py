"""Continuous staging, team-dimension upkeep and standings as feed files arrive.

The source is a folder (or one Parquet file) of feed lines in which every
source file arrives whole. Each micro-batch is handled in ``foreachBatch`` and
writes only outputs keyed by its batch id, replacing them if the batch runs
again; Spark's checkpoint records which files form each batch. A restart
therefore replays an unfinished batch over the same files and rewrites the
same outputs: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators.resolve import MATCH_TIERS, NONE, resolve_names
from pitchside.plans import dimensions as dims
from pitchside.plans import standings
from pitchside.sources import feed, storage

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.BinaryType()),
    ]
)

SIDE_FIGURES = ("matches", "wins", "draws", "losses", "points", "goals_for", "goals_against")


def stream_path(spark: SparkSession, path: str) -> str:
    """A streaming source path: the folder itself, or a glob naming exactly one file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(spark, source))


def _run(stream: DataFrame, handler, checkpoint: str, until_idle: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if until_idle else writer.start()
    if until_idle:
        query.awaitTermination()
    return query


def _versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(
        int(n.split("=", 1)[1]) for n, is_dir in storage.list_entries(spark, folder) if is_dir and n.startswith(prefix)
    )


# -- staged rows ---------------------------------------------------------------------------
def ingest_feed(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the staged rows of newly arrived files to ``table``; returns the stored rows."""

    def stage(batch: DataFrame, batch_id: int) -> None:
        storage.write_parquet(feed.staged_matches(batch), f"{table}/batch_id={batch_id}")

    _run(feed_stream(spark, source, max_files_per_trigger), stage, checkpoint)
    return spark.read.parquet(table).select(*feed.STAGED_COLUMNS)


# -- team dimension ------------------------------------------------------------------------
def maintain_team_dimension(
    spark: SparkSession,
    source: str,
    seeded: DataFrame,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the team dimension current: names no tier resolves to a seeded team get
    the next free ids; existing ids never change. One snapshot per batch."""
    seeded = seeded.select("team_name", "id_team", "location", "stadium_id", "seed_line")

    def update(batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in _versions(spark, store, "version=") if v < batch_id]
        current = spark.read.parquet(f"{store}/version={earlier[-1]}") if earlier else seeded
        staged = feed.staged_matches(batch)
        names = dims.match_team_names(staged).select(F.col("team_name").alias("raw_name"))
        resolved = resolve_names(names, dims.team_order(seeded), MATCH_TIERS)
        known = current.where(F.col("seed_line").isNull()).select(F.col("team_name").alias("raw_name"))
        new = resolved.where(F.col("tier") == NONE).select("raw_name").join(known, "raw_name", "left_anti")
        storage.write_parquet(dims.extend_team_dimension(current, new), f"{store}/version={batch_id}")

    _run(feed_stream(spark, source, max_files_per_trigger), update, checkpoint)
    versions = _versions(spark, store, "version=")
    return spark.read.parquet(f"{store}/version={versions[-1]}") if versions else seeded


# -- standings -----------------------------------------------------------------------------
def _side_partials(staged: DataFrame) -> DataFrame:
    """Per (season label, team name, role) sums of the side figures of one batch."""
    home = F.struct(F.lit(True).alias("is_home"), F.col("home_team_name").alias("team"), F.col("result_home").alias("gf"), F.col("result_away").alias("ga"))
    away = F.struct(F.lit(False).alias("is_home"), F.col("away_team_name").alias("team"), F.col("result_away").alias("gf"), F.col("result_home").alias("ga"))
    # Rows without a season stay: their names still take part in numbering new teams.
    sides = staged.select("season", F.inline(F.array(home, away))).where(F.col("team").isNotNull())
    played = F.col("gf").isNotNull() & F.col("ga").isNotNull()
    win = (played & (F.col("gf") > F.col("ga"))).cast("int")
    draw = (played & (F.col("gf") == F.col("ga"))).cast("int")
    return sides.groupBy("season", "team", "is_home").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(win).alias("wins"),
        F.sum(draw).alias("draws"),
        F.sum((played & (F.col("gf") < F.col("ga"))).cast("int")).alias("losses"),
        F.sum(win * standings.WIN_POINTS + draw * standings.DRAW_POINTS).alias("points"),
        F.sum(F.coalesce(F.col("gf"), F.lit(0))).alias("goals_for"),
        F.sum(F.coalesce(F.col("ga"), F.lit(0))).alias("goals_against"),
    )


def standings_from_partials(partials: DataFrame, team_seeded: DataFrame, season_seeded: DataFrame) -> DataFrame:
    """The team-season table from side partials keyed by natural keys.

    Team ids are resolved as in the match fact: the seeded team a name resolves
    to, else its id among all unresolved names appended after the largest seeded id.
    """
    names = partials.select(F.col("team").alias("raw_name")).distinct()
    resolved = resolve_names(names, dims.team_order(team_seeded), MATCH_TIERS)
    extended = dims.extend_team_dimension(team_seeded, resolved.where(F.col("tier") == NONE))
    appended = extended.where(F.col("seed_line").isNull()).select(F.col("team_name").alias("raw_name"), F.col("id_team").alias("_new"))
    ids = resolved.join(appended, "raw_name", "left").select(
        F.col("raw_name").alias("team"), F.coalesce("id_team", "_new").alias("id_team")
    )
    seasons = dims.season_lookup(season_seeded).withColumnRenamed("_label", "season")
    keyed = partials.join(ids, "team").join(seasons, "season")
    sums = keyed.groupBy("season_id", "id_team").agg(
        *[F.sum(F.when(F.col("is_home"), F.col(f)).otherwise(0)).alias(f"{f}_home") for f in SIDE_FIGURES],
        *[F.sum(F.when(~F.col("is_home"), F.col(f)).otherwise(0)).alias(f"{f}_away") for f in SIDE_FIGURES],
    )
    return standings.table_from_split_sums(sums, ("season_id", "id_team"))


def maintain_standings(
    spark: SparkSession,
    source: str,
    team_seeded: DataFrame,
    season_seeded: DataFrame,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the team-season table current as files arrive, late seasons included.

    Each batch adds its side partials to the totals that the batch before it left
    and stores both the new totals (one row per season, team and role) and the
    table under its batch id. A replayed batch starts from the same earlier totals.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        totals = _side_partials(feed.staged_matches(batch))
        earlier = [v for v in _versions(spark, f"{store}/totals", "version=") if v < batch_id]
        if earlier:
            both = spark.read.parquet(f"{store}/totals/version={earlier[-1]}").unionByName(totals)
            totals = both.groupBy("season", "team", "is_home").agg(*[F.sum(f).alias(f) for f in SIDE_FIGURES])
        totals = storage.materialize(totals, f"{store}/totals/version={batch_id}")
        table = standings_from_partials(totals, team_seeded, season_seeded)
        storage.write_parquet(table, f"{store}/table/version={batch_id}")

    _run(feed_stream(spark, source, max_files_per_trigger), update, checkpoint)
    versions = _versions(spark, f"{store}/table", "version=")
    if not versions:
        raise ValueError("no feed file has arrived yet")
    return spark.read.parquet(f"{store}/table/version={versions[-1]}")
