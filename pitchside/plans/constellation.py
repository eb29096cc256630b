"""The full declared schema: fourteen tables in which every declared key and reference holds.

Dimensions are written before facts. Rows that break a rule are set aside with the reason, and the written
tables are checked against all declared keys, references and not-null columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.plans import dimensions as dims
from pitchside.plans import matches, quality, scorers, standings
from pitchside.plans.model import Warehouse
from pitchside.sources import storage


@dataclass(frozen=True)
class Declared:
    """A table definition: columns with types, primary key, other unique columns, not-null columns, references."""

    columns: str
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    filled: tuple[str, ...] = ()
    refers: tuple[tuple[str, str, str], ...] = ()  # column, table, its column


TEAM, SEASON = ("D_Team", "id_team"), ("D_Season", "season_id")
_FIGURES = ", ".join(f"{name} INT" for name in standings.TABLE_FIGURES)
SCHEMA: dict[str, Declared] = {
    "D_City": Declared("id_city INT, city_name STRING, latitude DECIMAL(9,6), longitude DECIMAL(9,6)", ("id_city",), ("city_name",), ("city_name",)),
    "D_Season": Declared("season_id INT, season STRING, start_year INT, end_year INT, BeforeAfterIndependence STRING", ("season_id",), (), ("season",)),
    "D_Competition": Declared("id_competition INT, competition STRING", ("id_competition",), ("competition",), ("competition",)),
    "D_Stadium": Declared("id_stadium INT, stadium_name STRING, capacity INT", ("id_stadium",), ("stadium_name",), ("stadium_name",)),
    "D_Date": Declared("id_date INT, date DATE, time STRING, year INT, month INT, day INT", ("id_date",), (), ("date",)),
    "D_Player": Declared("id_player INT, player_name STRING, birth_date DATE, nationality STRING", ("id_player",), (), ("player_name",)),
    "D_Position": Declared("id_position INT, position_name STRING", ("id_position",), ("position_name",), ("position_name",)),
    "D_Team": Declared("id_team INT, team_name STRING, id_city INT, location STRING", ("id_team",), ("team_name",), ("team_name",), (("id_city", "D_City", "id_city"),)),
    "F_Match": Declared(
        "id_match STRING, id_date INT, id_home_team INT, id_away_team INT, id_competition INT, season_id INT, id_stadium INT, "
        "result_home INT, result_away INT, penalties STRING",
        ("id_match",),
        refers=(
            ("id_home_team", *TEAM), ("id_away_team", *TEAM), ("id_competition", "D_Competition", "id_competition"), ("season_id", *SEASON),
            ("id_date", "D_Date", "id_date"), ("id_stadium", "D_Stadium", "id_stadium"),
        ),
    ),
    "F_Team_Season": Declared(f"season_id INT, id_team INT, {_FIGURES}, goals_per_match DECIMAL(5,2), goals_against_per_match DECIMAL(5,2)", ("season_id", "id_team")),
    "F_Champions": Declared(
        "season_id INT, competition_id INT, winner_id INT, runnerup_id INT, goal_winner INT, goal_runnerup INT",
        ("season_id", "competition_id"),
        refers=(("season_id", *SEASON), ("competition_id", "D_Competition", "id_competition"), ("winner_id", *TEAM), ("runnerup_id", *TEAM)),
    ),
    "F_Team_Player_Season": Declared(
        "season_id INT, id_team INT, id_player INT, number STRING, id_position INT, market_value BIGINT",
        ("season_id", "id_team", "id_player"), (), ("id_position",),
        (("season_id", *SEASON), ("id_team", *TEAM), ("id_player", "D_Player", "id_player"), ("id_position", "D_Position", "id_position")),
    ),
    "F_TopScorers_By_Season": Declared("season_id INT, id_player INT, goals BIGINT", ("season_id", "id_player")),
    "F_TopScorers_AllTime": Declared("id_player INT, goals BIGINT", ("id_player",)),
}


class _Load:
    """Rows on their way into one table; those that break a rule get the first reason that holds for them.

    The rows are stored with a number each, so a repeated key is settled by one winner for each key and a
    join on the number: no key's copies meet in one task, however many there are.
    """

    def __init__(self, rows: DataFrame, folder: str):
        numbered = rows.withColumn("row_id", F.monotonically_increasing_id())
        self.rows = storage.materialize(numbered, folder).withColumn("reason", F.lit(None).cast("string"))

    def without_nulls(self, *columns: str) -> _Load:
        for column in columns:
            self.rows = self.rows.withColumn("reason", F.coalesce("reason", F.when(F.col(column).isNull(), F.lit(f"no {column}"))))
        return self

    def one_per(self, key: Sequence[str], *largest: Column) -> _Load:
        """Keep the row with the largest values for each key."""
        winner = F.max(F.struct(*(c.alias(f"c{i}") for i, c in enumerate(largest)), "row_id"))["row_id"]
        kept = self.rows.where(F.col("reason").isNull()).groupBy(*key).agg(winner.alias("row_id")).select("row_id", F.lit(True).alias("kept"))
        lost = F.when(F.col("kept").isNull(), F.lit(f"repeated {', '.join(key)}"))
        self.rows = self.rows.join(kept, "row_id", "left").withColumn("reason", F.coalesce("reason", lost)).drop("kept")
        return self


def broken_rules(written: dict[str, DataFrame]) -> DataFrame:
    """Declared rules that the tables break: table_name, rule, and how many keys, values or rows do."""
    keys = [(t, key) for t, d in SCHEMA.items() for key in (d.key, *((c,) for c in d.unique))]
    references = [(t, *r) for t, d in SCHEMA.items() for r in d.refers]
    filled = [(t, c, True, None, None) for t, d in SCHEMA.items() for c in dict.fromkeys((*d.key, *d.filled))]
    found = (
        quality.primary_key_audit(written, keys).select("table_name", F.concat(F.lit("unique "), "key_columns").alias("rule"), F.lit(1).cast("long").alias("n")),
        quality.foreign_key_audit(written, references).select("table_name", F.concat(F.lit("reference "), "column_name"), "orphan_rows"),
        quality.column_rule_audit(written, filled).where(~F.col("ok")).select("table_name", F.concat(F.lit("not null "), "column_name"), "violations"),
    )
    return reduce(DataFrame.union, found).groupBy("table_name", "rule").agg(F.sum("n").alias("n"))


def build_constellation(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write all declared tables under ``out_dir/tables`` and what they reject under ``out_dir/rejected``.

    Returns table_name, rows (kept) and rejected, for each table. A second run leaves the same tables. If
    the written tables broke a declared rule, the run would stop with an error that names it.
    """
    spark, written, rejected = wh.spark, {}, {}

    def write(table: str, rows: DataFrame | _Load) -> None:
        if isinstance(rows, _Load):
            storage.write_parquet(rows.rows.where(F.col("reason").isNotNull()).drop("row_id"), f"{out_dir}/rejected/{table}")
            rejected[table] = spark.read.schema(rows.rows.drop("row_id").schema).parquet(f"{out_dir}/rejected/{table}")
            rows = rows.rows.where(F.col("reason").isNull())
        fields = spark.createDataFrame([], SCHEMA[table].columns).schema
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]
        written[table] = storage.materialize(rows.select(columns), f"{out_dir}/tables/{table}")

    def load(table: str, rows: DataFrame) -> _Load:
        return _Load(rows, f"{out_dir}/incoming/{table}")

    cities, _ = dims.city_dimension(wh.team_seeded)
    write("D_City", cities)
    write("D_Season", load("D_Season", wh.season_seeded.withColumnRenamed("era", "BeforeAfterIndependence")).without_nulls("season"))
    write("D_Competition", wh.competitions)
    write("D_Stadium", wh.stadiums)
    write("D_Date", wh.dates)
    write("D_Player", wh.players_extended)
    write("D_Position", wh.positions)
    seed_line = F.coalesce("seed_line", F.lit(-1))
    teams = dims.with_city(wh.team_extended, written["D_City"])
    write("D_Team", load("D_Team", teams).one_per(["team_name"], seed_line).one_per(["id_team"], seed_line))

    fact = matches.with_stadium(wh.fact, wh.stadiums)
    played = load("F_Match", fact).without_nulls("id_match").one_per(["id_match"], F.col("source_file"), F.col("line_no"))
    write("F_Match", played)
    write("F_Team_Season", standings.team_season_table(written["F_Match"]))
    champions = load("F_Champions", wh.champions).without_nulls("season_id", "competition_id")
    write("F_Champions", champions.one_per(["season_id", "competition_id"], -F.col("row_no")))
    write("F_Team_Player_Season", load("F_Team_Player_Season", wh.roster).without_nulls("id_position"))
    write("F_TopScorers_By_Season", scorers.scorer_fact(wh.season_scorers, wh.players_extended, by_season=True))
    write("F_TopScorers_AllTime", scorers.scorer_fact(wh.career_scorers, wh.players_extended, by_season=False))

    broken = [f"{r.table_name}: {r.rule} ({r.n})" for r in broken_rules(written).collect()]
    if broken:
        raise RuntimeError(f"the written tables break declared rules: {'; '.join(broken)}")
    size = lambda table, rows, name: rows.agg(F.lit(table).alias("table_name"), F.lit(name).alias("name"), F.count(F.lit(1)).alias("n"))
    sizes = [size(t, rows, name) for name, frames in (("rows", written), ("rejected", rejected)) for t, rows in frames.items()]
    n = {(r.table_name, r.name): r.n for r in reduce(DataFrame.union, sizes).collect()}
    return spark.createDataFrame([(t, n[t, "rows"], n.get((t, "rejected"), 0)) for t in SCHEMA], "table_name string, rows long, rejected long")
