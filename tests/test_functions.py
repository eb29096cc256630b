from datetime import datetime

from pyspark.sql import functions as F

from pitchside.functions import parse, rates, text
from pitchside.sources import feed


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_header_names(spark):
    assert one(spark, text.header_name, "Result.RegulationTime") == "result_regulationtime"
    assert one(spark, text.header_name, "statistics.throw-ins.home") == "statistics_throw-ins_home"
    assert one(spark, text.header_name, " Venue ") == "venue"


def test_binding_prefers_exact_over_substring(spark):
    names = ["home_image", "home_team"]
    df = spark.createDataFrame([(names,)], "n array<string>")
    pos = df.select(feed.role_positions(F.col("n")).alias("p")).first()["p"]
    assert pos["home_team_name"] == 2


def test_competition_from_path(spark):
    assert one(spark, parse.competition_from_path, "cup/super_cup/x.csv") == "super_cup"
    assert one(spark, parse.competition_from_path, "friendly/x.csv") is None
    assert one(spark, parse.competition_from_path, "matches\\CUP\\x.csv") == "cup"


def test_season_from_file_name(spark):
    def season(path):
        df = spark.createDataFrame([(path,)], "p string")
        comp = parse.competition_from_path(F.col("p"))
        return df.select(parse.season_from_file_name(parse.file_name(F.col("p")), comp).alias("s")).first()["s"]

    assert season("cup/x_1_2019_2020.csv") == "2019-20"
    assert season("cup/x_2000-01.csv") == "2000-01"
    assert season("cup/x.csv") is None
    assert season("cup/x_1999.csv") == "1999-00"
    assert season("ligue_1/x_2019.csv") == "2019"
    assert season("supercup/x_2019.csv") == "2019"
    assert season("cup/x_latest.csv") is None


def test_primary_club(spark):
    assert one(spark, text.primary_club, "A (80), B (12)") == "A"
    assert one(spark, text.primary_club, "A (80") == "A (80"
    assert one(spark, text.primary_club, "(80)") is None
    assert one(spark, text.primary_club, "   ") is None


def test_lenient_numbers_and_dates(spark):
    assert one(spark, parse.truncated_int, "2.9") == 2
    assert one(spark, parse.truncated_int, "-2.9") == -2
    assert one(spark, parse.truncated_int, " 7 ") == 7
    assert one(spark, parse.truncated_int, "x") is None
    assert one(spark, lambda c: parse.truncated_int(c, F.lit(0)), "n/a") == 0
    assert one(spark, parse.kickoff, "08.06.2011 16:00") == datetime(2011, 6, 8, 16, 0)
    assert one(spark, parse.kickoff, "2011-06-08 16:00") == datetime(2011, 6, 8, 16, 0)
    assert one(spark, parse.kickoff, "junk") is None


def test_rates_round_as_declared(spark):
    df = spark.createDataFrame([(9, 8), (23, 40), (49, 40), (1, 0)], "a int, b int")
    half_even = [r[0] for r in df.select(rates.rate_half_even(F.col("a"), F.col("b"))).collect()[:3]]
    assert half_even == [1.12, 0.57, 1.23]
    dec = [r[0] for r in df.select(rates.rate_decimal(F.col("a"), F.col("b"))).collect()]
    assert [str(x) if x is not None else None for x in dec] == ["1.13", "0.58", "1.23", None]


def test_fold_drops_accents_and_case(spark):
    assert one(spark, text.fold, "Étoile Beta") == "etoile beta"
    assert one(spark, text.fold, "Ouéd Ksar") == "oued ksar"


def test_honours_season_labels(spark):
    assert one(spark, parse.honours_season_label, "1955–56") == "1955-56"
    assert one(spark, parse.honours_season_label, "1999-2000") == "1999-00"
    assert one(spark, parse.honours_season_label, "2020") == "2019-20"
    assert one(spark, parse.season_end_year, "1999-00") == 2000
    assert one(spark, parse.season_end_year, "1999-2000") == 2000
    assert one(spark, parse.season_end_year, "1999") is None


def test_kickoff_ignores_the_session_time_zone(spark):
    # 02:30 doesn't exist on this day in New York.
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("10.03.2024 02:30",), ("2024-11-03 01:30",), ("TBD",), (None,)], "t string")
        got = [r.k for r in df.select(parse.kickoff(F.col("t")).cast("string").alias("k")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-03-10 02:30:00", "2024-11-03 01:30:00", None, None]


def test_fold_covers_letters_beyond_latin(spark):
    df = spark.createDataFrame([("ガÉé",)], "t string")
    assert df.select(text.fold(F.col("t"))).first()[0] == "カee"
