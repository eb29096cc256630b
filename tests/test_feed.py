from datetime import datetime

import duckdb

from pitchside.sources import feed, feed_sql

# Invented feed lines covering the drift the ingestion must absorb.
HEADER_A = b"matchId,stage,status,date,home.name,home.image,away.name,away.image,result.home,result.away,result.regulationTime,result.penalties,information.venue,information.capacity"
HEADER_B = b"stage,status,match_date,home_name,away_name,result_home,result_away, Venue "
ROWS = [
    ("matches/cup/a_2019_2020.csv", 0, HEADER_A),
    ("matches/cup/a_2019_2020.csv", 1, b"AB12cd34,FINAL,FINISHED,08.06.2011 16:00, US Alpha ,u,Beta,u,2,1,,,\"Stade X, Annexe (Town)\",46 110"),
    ("matches/cup/a_2019_2020.csv", 2, b"AB12cd35,ROUND 1,,TBD,NA,u,,u,2.0,x"),
    ("matches/cup/a_2019_2020.csv", 3, b"AB12cd35,ROUND 1,,TBD,NA,u,,u,2.0,x"),
    ("matches/cup/a_2019_2020.csv", 4, b""),
    ("matches/LIGUE_1/b_2019.csv", 0, HEADER_B + b"\r"),
    ("matches/LIGUE_1/b_2019.csv", 1, b"R1,FINISHED,2011-06-08 16:00,\xc9toile,Gamma,N/A,3,Stade \xe9\r"),
    ("matches/LIGUE_1/b_2019.csv", 2, b"R2,finished,01.01.2012 10:00,Gamma,None,null,None,\r"),
    ("matches/cup/only_header_2018.csv", 0, HEADER_A),
    ("matches/cup/notes.txt", 0, b"List of champions"),
    ("matches/friendly/c_latest.csv", 0, b"match_id,round,state,kickoff,home_team,away_team,home_score,away_score"),
    ("matches/friendly/c_latest.csv", 1, b"X1,R,OK,01.02.2013 18:30,A,B,1,1,extra,fields"),
    ("matches/friendly/c_latest.csv", 2, b"X2,R,OK"),
]

CUP, LEAGUE, FRIENDLY = "matches/cup/a_2019_2020.csv", "matches/LIGUE_1/b_2019.csv", "matches/friendly/c_latest.csv"
# The staged columns whose values some line has; all others are null.
STAGED = [
    dict(source_file=CUP, line_no=1, id_match="AB12cd34", stage="FINAL", status="FINISHED", date_raw="08.06.2011 16:00", date_parsed=datetime(2011, 6, 8, 16), home_team_name="US Alpha", away_team_name="Beta", result_home=2, result_away=1, venue="Stade X, Annexe (Town)", capacity="46 110", competition="cup", season="2019-20"),
    dict(source_file=CUP, line_no=2, id_match="AB12cd35", stage="ROUND 1", date_raw="TBD", result_home=2, competition="cup", season="2019-20"),
    dict(source_file=CUP, line_no=3, id_match="AB12cd35", stage="ROUND 1", date_raw="TBD", result_home=2, competition="cup", season="2019-20"),
    dict(source_file=LEAGUE, line_no=1, id_match=f"{LEAGUE}:0", stage="R1", status="FINISHED", date_raw="2011-06-08 16:00", date_parsed=datetime(2011, 6, 8, 16), home_team_name="Étoile", away_team_name="Gamma", result_away=3, venue="Stade é", competition="ligue_1", season="2019"),
    dict(source_file=LEAGUE, line_no=2, id_match=f"{LEAGUE}:1", stage="R2", status="finished", date_raw="01.01.2012 10:00", date_parsed=datetime(2012, 1, 1, 10), home_team_name="Gamma", competition="ligue_1", season="2019"),
    dict(source_file=FRIENDLY, line_no=1, id_match="X1", stage="R", status="OK", date_raw="01.02.2013 18:30", date_parsed=datetime(2013, 2, 1, 18, 30), home_team_name="A", away_team_name="B", result_home=1, result_away=1),
    dict(source_file=FRIENDLY, line_no=2, id_match="X2", stage="R", status="OK"),
]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line binary")


def as_dicts(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda d: (d["source_file"], d["line_no"]))


def test_staging_of_drifting_lines(spark):
    got = as_dicts(feed.staged_matches(lines_df(spark, ROWS)))
    assert [{k: v for k, v in d.items() if v is not None} for d in got] == sorted(STAGED, key=lambda d: (d["source_file"], d["line_no"]))
    assert all(list(d) == list(feed.STAGED_COLUMNS) for d in got)


def test_inventory_reports_skipped_and_empty_files(spark):
    inv = {r.file_path: r for r in feed.file_inventory(lines_df(spark, ROWS)).collect()}
    assert inv["matches/cup/notes.txt"].status == "skipped"
    assert inv["matches/cup/only_header_2018.csv"].status == "empty"
    assert inv["matches/LIGUE_1/b_2019.csv"].encoding == "ISO-8859-1"
    assert inv["matches/LIGUE_1/b_2019.csv"].header_columns == 8
    assert inv["matches/cup/a_2019_2020.csv"].data_lines == 4


def test_layouts_keep_column_order(spark):
    layouts = {tuple(r.columns): r for r in feed.feed_layouts(lines_df(spark, ROWS)).collect()}
    wide = (
        "matchid", "stage", "status", "date", "home_name", "home_image", "away_name", "away_image", "result_home", "result_away",
        "result_regulationtime", "result_penalties", "information_venue", "information_capacity",
    )
    assert layouts[wide].files == 2


def test_staging_equals_reference_sql_on_more_lines(spark, data_dir):
    path = f"{data_dir}/sf0.01/feed_lines.parquet"
    db = duckdb.connect()
    db.execute(f"CREATE VIEW feed_lines AS SELECT * FROM '{path}'")
    got = [tuple(r) for r in feed.staged_matches(spark.read.parquet(path)).collect()]
    assert sorted(got, key=repr) == sorted(db.execute(feed_sql.FEED_STAGED_MATCHES_SQL).fetchall(), key=repr)
