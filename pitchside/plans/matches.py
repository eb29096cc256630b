"""Team-name resolution and the match fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import broadcast_if_small
from pitchside.operators.resolve import MATCH_TIERS, NONE, resolve_names
from pitchside.plans.dimensions import DEFAULT_COMPETITION, match_team_names, season_lookup, team_order

FACT_COLUMNS: tuple[str, ...] = (
    "source_file", "line_no", "id_match", "id_date", "id_home_team", "id_away_team", "id_competition",
    "season_id", "id_stadium", "stage", "status", "result_home", "result_away", "regulation_time",
    "penalties", "venue",
)
# Keys a match fact row must carry, in reporting order.
REQUIRED_FACT_KEYS: tuple[str, ...] = ("id_home_team", "id_away_team", "id_competition", "season_id")
# Columns written as -1 when missing in compatibility mode.
SENTINEL_COLUMNS: tuple[str, ...] = (
    "id_date", "id_home_team", "id_away_team", "id_competition", "season_id", "result_home", "result_away",
)


def resolve_match_names(staged: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Each distinct home or away name resolved by exact, folded, then containment tiers."""
    names = match_team_names(staged).select(F.col("team_name").alias("raw_name"))
    return resolve_names(names, team_order(team_dim), MATCH_TIERS)


def unresolved_names(resolution: DataFrame, staged: DataFrame) -> DataFrame:
    """Names no tier resolves, with how many staged rows use them at home and away."""
    none = resolution.where(F.col("tier") == NONE).select("raw_name")
    sides = staged.select(
        F.explode(
            F.array(
                F.struct(F.col("home_team_name").alias("raw_name"), F.lit(1).alias("h"), F.lit(0).alias("a")),
                F.struct(F.col("away_team_name").alias("raw_name"), F.lit(0).alias("h"), F.lit(1).alias("a")),
            )
        ).alias("s")
    ).select("s.*").where(F.col("raw_name").isNotNull())
    counts = sides.groupBy("raw_name").agg(
        F.sum("h").cast("bigint").alias("home_rows"), F.sum("a").cast("bigint").alias("away_rows")
    )
    return none.join(counts, "raw_name").select("raw_name", "home_rows", "away_rows")


def name_variants(resolution: DataFrame, staged: DataFrame) -> DataFrame:
    """Each resolved raw spelling with its team, tier and number of staged sides."""
    used = staged.select(F.explode(F.array("home_team_name", "away_team_name")).alias("raw_name")).where(
        F.col("raw_name").isNotNull()
    )
    counts = used.groupBy("raw_name").agg(F.count(F.lit(1)).alias("rows"))
    return (
        resolution.where(F.col("tier") != NONE)
        .join(counts, "raw_name")
        .select("id_team", "raw_name", "tier", F.col("rows").cast("bigint"))
    )


def team_id_lookup(resolution: DataFrame, team_extended: DataFrame) -> DataFrame:
    """raw name -> team id: the resolved id, else the id appended for the name."""
    appended = team_extended.where(F.col("seed_line").isNull()).select(
        F.col("team_name").alias("raw_name"), F.col("id_team").alias("_appended")
    )
    return resolution.join(appended, "raw_name", "left").select(
        "raw_name", F.coalesce(F.col("id_team"), F.col("_appended")).alias("id_team")
    )


def home_stadiums(team_extended: DataFrame) -> DataFrame:
    """Per team id, the stadium of its row with the smallest seed line."""
    return (
        team_extended.where(F.col("seed_line").isNotNull())
        .groupBy("id_team")
        .agg(F.min_by("stadium_id", "seed_line").alias("id_stadium"))
    )


def match_fact(
    staged: DataFrame,
    names: DataFrame,
    dates: DataFrame,
    competitions: DataFrame,
    season_seeded: DataFrame,
    stadiums: DataFrame,
    default_competition: str = DEFAULT_COMPETITION,
) -> DataFrame:
    """One fact row per staged row with surrogate keys; missing keys stay null.

    ``names`` maps raw_name to id_team; ``stadiums`` maps id_team to id_stadium.
    Every lookup is a left join against a dimension-sized table, broadcast when
    its row count is within the broadcast bound, so the staged rows are never
    shuffled by a key that one busy club or matchday can dominate. A lookup
    past the bound is left to a shuffle join with adaptive skew handling.
    """
    names = broadcast_if_small(names)
    home = names.select(F.col("raw_name").alias("home_team_name"), F.col("id_team").alias("id_home_team"))
    away = names.select(F.col("raw_name").alias("away_team_name"), F.col("id_team").alias("id_away_team"))
    date_ids = broadcast_if_small(dates.select(F.col("date").alias("date_parsed"), "id_date"))
    comp_ids = broadcast_if_small(competitions.select(F.col("competition").alias("_comp"), "id_competition"))
    season_ids = broadcast_if_small(season_lookup(season_seeded).withColumnRenamed("_label", "season"))
    stadium_ids = broadcast_if_small(stadiums.select(F.col("id_team").alias("id_home_team"), "id_stadium"))
    fact = (
        staged.withColumn("_comp", F.coalesce(F.col("competition"), F.lit(default_competition)))
        .join(home, "home_team_name", "left")
        .join(away, "away_team_name", "left")
        .join(date_ids, "date_parsed", "left")
        .join(comp_ids, "_comp", "left")
        .join(season_ids, "season", "left")
        .join(stadium_ids, "id_home_team", "left")
    )
    keys = {"id_date", "id_home_team", "id_away_team", "id_competition", "season_id", "id_stadium"}
    return fact.select(*[F.col(c).cast("int").alias(c) if c in keys else F.col(c) for c in FACT_COLUMNS])


def with_stadium(fact: DataFrame, stadiums: DataFrame) -> DataFrame:
    """The fact with each match's real stadium as ``id_stadium``, and ``origin``: where it is known from.

    It is the venue that the match names ('venue'), else the ground named most often for its home team
    ('home'), else null ('none'). Of equally frequent grounds the one with the smallest id counts.
    """
    ids = broadcast_if_small(stadiums.select(F.col("stadium_name").alias("venue"), F.col("id_stadium").alias("named")))
    rows = fact.drop("id_stadium").join(ids, "venue", "left")
    counts = rows.where(F.col("named").isNotNull() & F.col("id_home_team").isNotNull()).groupBy("id_home_team", "named").count()
    usual = counts.groupBy("id_home_team").agg(F.min_by("named", F.struct(-F.col("count"), "named")).alias("usual"))
    origin = F.when(F.col("venue").isNotNull(), "venue").when(F.col("usual").isNotNull(), "home").otherwise("none")
    found = rows.join(broadcast_if_small(usual), "id_home_team", "left")
    return found.withColumn("id_stadium", F.coalesce("named", "usual").cast("int")).withColumn("origin", origin).drop("named", "usual")


def match_stadiums(fact: DataFrame, stadiums: DataFrame) -> DataFrame:
    """The real stadium of each match, as ``with_stadium`` finds it."""
    return with_stadium(fact, stadiums).select("source_file", "line_no", "id_stadium", "origin")


def sentinel_fact(fact: DataFrame) -> DataFrame:
    """The fact in compatibility mode: missing keys and scores written as -1."""
    return fact.select(
        *[F.coalesce(F.col(c), F.lit(-1)).alias(c) if c in SENTINEL_COLUMNS else F.col(c) for c in FACT_COLUMNS]
    )


def quarantine(fact: DataFrame) -> DataFrame:
    """Fact rows lacking a required key, with the missing keys in order."""
    missing = F.filter(
        F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in REQUIRED_FACT_KEYS]), lambda x: x.isNotNull()
    )
    return fact.withColumn("missing", missing).where(F.size("missing") > 0).select(
        "source_file", "line_no", "id_match", "missing"
    )


def match_sides(fact: DataFrame) -> DataFrame:
    """Each match as a home side and an away side with goals for and against."""
    home = F.struct(
        F.lit("home").alias("side"),
        F.col("id_home_team").alias("id_team"),
        F.col("result_home").alias("goals_for"),
        F.col("result_away").alias("goals_against"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.col("id_away_team").alias("id_team"),
        F.col("result_away").alias("goals_for"),
        F.col("result_home").alias("goals_against"),
    )
    return fact.select(
        "source_file", "line_no", "season_id", "id_competition", F.inline(F.array(home, away))
    ).select("source_file", "line_no", "side", "season_id", "id_competition", "id_team", "goals_for", "goals_against")


def keyed_fact(staged: DataFrame, teams: DataFrame, seasons: DataFrame) -> DataFrame:
    """A minimal fact over staged matches: team and season ids by exact natural key.

    ``teams`` has team_name, id_team; ``seasons`` has season, season_id. Rows
    keep their scores; unmatched keys stay null.
    """
    t = broadcast_if_small(teams.select("team_name", "id_team"))
    s = broadcast_if_small(seasons.select("season", "season_id"))
    return (
        staged.join(t.select(F.col("team_name").alias("home_team_name"), F.col("id_team").alias("id_home_team")), "home_team_name", "left")
        .join(t.select(F.col("team_name").alias("away_team_name"), F.col("id_team").alias("id_away_team")), "away_team_name", "left")
        .join(s, "season", "left")
        .select("source_file", "line_no", "id_match", "season_id", "id_home_team", "id_away_team", "result_home", "result_away")
    )
