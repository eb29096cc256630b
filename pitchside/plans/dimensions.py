"""Dimension builders: teams, competitions, seasons, stadiums, kickoff dates, cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.parse import era, season_end_year, season_start_year
from pitchside.functions.text import clean_name, remove_ws, strip_ws
from pitchside.operators.keys import sequence_ids

# Competition of a staged match whose feed path names none.
DEFAULT_COMPETITION = "ligue_1"

# Offset that places appended team members after every seeded line in dimension order.
_APPENDED_ORDER = 1 << 40


def _null_int() -> F.Column:
    return F.lit(None).cast("int")


def match_team_names(staged: DataFrame) -> DataFrame:
    """Distinct non-null home and away names (already stripped at staging)."""
    return (
        staged.select(F.explode(F.array("home_team_name", "away_team_name")).alias("team_name"))
        .where(F.col("team_name").isNotNull())
        .distinct()
    )


def derive_team_dimension(staged: DataFrame) -> DataFrame:
    """Team members from the names seen in matches, numbered in code-point order."""
    names = match_team_names(staged)
    return sequence_ids(names, ["team_name"], "id_team").select(
        "team_name", "id_team", F.lit(None).cast("string").alias("location"), _null_int().alias("stadium_id")
    )


def seed_team_dimension(club_list: DataFrame) -> DataFrame:
    """Team members from the club seed list, keeping its ids.

    Names lose surrounding white space; rows then equal on every attribute are
    kept once, at their first line. seed_line records the line.
    """
    return (
        club_list.select(
            strip_ws(F.col("team_name")).alias("team_name"),
            F.col("id_team").cast("int").alias("id_team"),
            "location",
            F.col("stadium_id").cast("int").alias("stadium_id"),
            "line_no",
        )
        .groupBy("team_name", "id_team", "location", "stadium_id")
        .agg(F.min("line_no").cast("int").alias("seed_line"))
    )


def renumber_team_dimension(club_list: DataFrame) -> DataFrame:
    """Team members from a seed list whose ids are not trusted: numbered in file order."""
    first = club_list.groupBy(strip_ws(F.col("team_name")).alias("team_name")).agg(
        F.min("line_no").alias("first_line")
    )
    return sequence_ids(first, ["first_line", "team_name"], "id_team").select(
        "team_name", "id_team", F.lit(None).cast("string").alias("location"), _null_int().alias("stadium_id")
    )


def competition_dimension(staged: DataFrame, default: str = DEFAULT_COMPETITION) -> DataFrame:
    """Distinct competitions (null counts as the default), numbered in code-point order."""
    comps = staged.select(F.coalesce(F.col("competition"), F.lit(default)).alias("competition")).distinct()
    return sequence_ids(comps, ["competition"], "id_competition").select("competition", "id_competition")


def seed_name_dimension(seed: DataFrame, name: str, place: str, id_col: str) -> DataFrame:
    """Distinct names of a seed list, numbered by their first ``place`` in it.

    Only names are taken from the list; any ids and attributes it holds are not trusted.
    """
    first = seed.where(F.col(name).isNotNull()).groupBy(name).agg(F.min(place).alias("_first"))
    return sequence_ids(first, ["_first", name], id_col).select(name, id_col)


def derive_season_dimension(staged: DataFrame) -> DataFrame:
    """Distinct season labels numbered in first-seen order (first file, then first line)."""
    first = (
        staged.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.min(F.struct("source_file", "line_no")).alias("_first"))
    )
    return sequence_ids(first, [F.col("_first"), F.col("season")], "season_id").select("season_id", "season")


def seed_season_dimension(season_list: DataFrame) -> DataFrame:
    """Season members from the seed list: per id, the row with the smallest line."""
    return (
        season_list.groupBy(F.col("season_id").cast("int").alias("season_id"))
        .agg(F.min_by(F.struct("season", "start_year", "end_year", "era", "line_no"), "line_no").alias("r"))
        .select(
            "season_id",
            F.col("r.season").alias("season"),
            F.col("r.start_year").cast("int").alias("start_year"),
            F.col("r.end_year").cast("int").alias("end_year"),
            F.col("r.era").alias("era"),
            F.col("r.line_no").cast("int").alias("seed_line"),
        )
    )


def season_attributes(seasons: DataFrame) -> DataFrame:
    """Start year, end year and era of seasons known only by their labels."""
    start = season_start_year(F.col("season"))
    return seasons.select(
        "season_id",
        "season",
        start.alias("start_year"),
        season_end_year(F.col("season")).alias("end_year"),
        era(start).alias("era"),
    )


def stadium_dimension(staged: DataFrame) -> DataFrame:
    """Distinct venue texts numbered in code-point order, with their largest stated capacity."""
    digits = remove_ws(F.col("capacity"))
    cap = F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("int"))
    venues = (
        staged.where(F.col("venue").isNotNull())
        .groupBy(F.col("venue").alias("stadium_name"))
        .agg(F.max(cap).alias("capacity"))
    )
    return sequence_ids(venues, ["stadium_name"], "id_stadium").select("stadium_name", "id_stadium", "capacity")


def date_dimension(staged: DataFrame) -> DataFrame:
    """One member per distinct kickoff timestamp, ascending, with its calendar parts."""
    dates = staged.where(F.col("date_parsed").isNotNull()).select(F.col("date_parsed").alias("date")).distinct()
    return sequence_ids(dates, ["date"], "id_date").select(
        "date",
        "id_date",
        F.date_format("date", "yyyy-MM-dd HH:mm:ss").alias("date_iso"),
        F.date_format("date", "HH:mm:ss").alias("time"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def with_city(teams: DataFrame, cities: DataFrame) -> DataFrame:
    """The teams with the id_city of their location."""
    ids = cities.select(F.col("city_name").alias("_city"), "id_city")
    return teams.withColumn("_city", clean_name(F.col("location"))).join(ids, "_city", "left").drop("_city")


def city_dimension(team_seeded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cities from the seeded teams' locations, and the seeded teams with their id_city."""
    cities = team_seeded.select(clean_name(F.col("location")).alias("city_name")).where(
        F.col("city_name").isNotNull()
    ).distinct()
    cities = sequence_ids(cities, ["city_name"], "id_city").select(
        "id_city",
        "city_name",
        F.lit(None).cast("decimal(9,6)").alias("latitude"),
        F.lit(None).cast("decimal(9,6)").alias("longitude"),
    )
    return cities, with_city(team_seeded, cities)


def extend_team_dimension(team_seeded: DataFrame, unresolved_names: DataFrame) -> DataFrame:
    """Seeded members plus each unresolved name, numbered after the largest seeded id."""
    top = team_seeded.agg(F.coalesce(F.max("id_team"), F.lit(0)).alias("_top"))
    names = unresolved_names.select(F.col("raw_name").alias("team_name")).distinct()
    appended = (
        sequence_ids(names, ["team_name"], "_n")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(top.withColumn("_one", F.lit(1))), "_one")  # one row: the largest seeded id
        .select(
            "team_name",
            (F.col("_top") + F.col("_n")).cast("int").alias("id_team"),
            F.lit(None).cast("string").alias("location"),
            _null_int().alias("stadium_id"),
            _null_int().alias("seed_line"),
        )
    )
    return team_seeded.select("team_name", "id_team", "location", "stadium_id", "seed_line").unionByName(appended)


def team_order(team_dim: DataFrame) -> DataFrame:
    """Adds ``ord``: seeded rows by seed line, then appended members by id."""
    return team_dim.withColumn(
        "ord",
        F.coalesce(F.col("seed_line").cast("bigint"), F.lit(_APPENDED_ORDER) + F.col("id_team").cast("bigint")),
    )


def season_lookup(season_seeded: DataFrame) -> DataFrame:
    """Season id per exact label: the seeded row with the largest seed line."""
    return (
        season_seeded.where(F.col("season").isNotNull())
        .groupBy(F.col("season").alias("_label"))
        .agg(F.max_by("season_id", "seed_line").alias("season_id"))
    )


def previous_seasons(season_seeded: DataFrame) -> DataFrame:
    """Pairs (season_id, prev_season_id): the seeded season with start year Y-1 and a
    seven-character label precedes a season starting in Y."""
    prev = season_seeded.where((F.length("season") == 7) & F.col("start_year").isNotNull()).groupBy(
        F.col("start_year").alias("_py")
    ).agg(F.min("season_id").alias("prev_season_id"))
    return season_seeded.where(F.col("start_year").isNotNull()).select(
        "season_id", (F.col("start_year") - 1).alias("_py")
    ).join(prev, "_py").select("season_id", "prev_season_id")
