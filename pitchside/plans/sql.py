"""DuckDB SQL stating what the warehouse jobs return, over views named after the
input tables. Used as an independent reference in tests."""

from __future__ import annotations

from pitchside.sources.feed_sql import STAGED_BASE_SQL


def _strip(v: str) -> str:
    return rf"regexp_replace({v}, '^[\s\p{{Z}}\x{{FEFF}}]+|[\s\p{{Z}}\x{{FEFF}}]+$', '', 'g')"


def _fold(v: str) -> str:
    return f"strip_accents(lower({v}))"


SEEDED_SQL = f"""
seeded AS (
  SELECT {_strip('team_name')} AS team_name, id_team, location, stadium_id, CAST(min(line_no) AS INTEGER) AS seed_line
  FROM club_list GROUP BY ALL),
season_seeded AS (
  SELECT season_id, (list(season ORDER BY line_no))[1] AS season, (list(start_year ORDER BY line_no))[1] AS start_year,
         (list(end_year ORDER BY line_no))[1] AS end_year, (list(era ORDER BY line_no))[1] AS era,
         CAST(min(line_no) AS INTEGER) AS seed_line
  FROM season_list GROUP BY season_id),
season_ids AS (
  SELECT season AS label, arg_max(season_id, seed_line) AS season_id FROM season_seeded WHERE season IS NOT NULL GROUP BY season)"""

TEAM_DIMENSION_SEEDED_SQL = "WITH " + SEEDED_SQL + """
SELECT * FROM seeded
"""

TEAM_DIMENSION_RENUMBERED_SQL = f"""
SELECT team_name, CAST(row_number() OVER (ORDER BY min(line_no), team_name) AS INTEGER) AS id_team,
       CAST(NULL AS VARCHAR) AS location, CAST(NULL AS INTEGER) AS stadium_id
FROM (SELECT {_strip('team_name')} AS team_name, line_no FROM club_list) GROUP BY team_name
"""

SEASON_DIMENSION_SEEDED_SQL = "WITH " + SEEDED_SQL + """
SELECT * FROM season_seeded
"""

CITY_DIMENSION_SQL = "WITH " + SEEDED_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY city_name) AS INTEGER) AS id_city, city_name,
       CAST(NULL AS DECIMAL(9,6)) AS latitude, CAST(NULL AS DECIMAL(9,6)) AS longitude
FROM (SELECT DISTINCT NULLIF({_strip('location')}, '') AS city_name FROM seeded) WHERE city_name IS NOT NULL
"""

CHAMPIONS_COPY_SQL = """
SELECT competition, row_no, era_note, era, season, winner, score, runner_up, date_text, venue FROM honours
"""

PLAYER_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS id_player, player_name, birth_date, nationality
FROM (
  SELECT lower({_strip('player_name')}) AS k,
         arg_min({_strip('player_name')}, row_no) AS player_name,
         arg_min(birth_date, row_no) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
         arg_min(nationality, row_no) FILTER (WHERE nationality IS NOT NULL) AS nationality
  FROM squad_entries GROUP BY 1)
"""

POSITION_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY position_name) AS INTEGER) AS id_position, position_name
FROM (SELECT DISTINCT lower(NULLIF({_strip('position')}, '')) AS position_name FROM squad_entries)
WHERE position_name IS NOT NULL
"""

DIMENSIONS_SQL = STAGED_BASE_SQL + "," + SEEDED_SQL + rf""",
team_names AS (
  SELECT DISTINCT n AS team_name FROM (SELECT home_team_name AS n FROM staged UNION ALL SELECT away_team_name FROM staged)
  WHERE n IS NOT NULL),
competitions AS (
  SELECT competition, CAST(row_number() OVER (ORDER BY competition) AS INTEGER) AS id_competition
  FROM (SELECT DISTINCT coalesce(competition, 'ligue_1') AS competition FROM staged)),
seasons_derived AS (
  SELECT CAST(row_number() OVER (ORDER BY min((source_file, line_no)), season) AS INTEGER) AS season_id, season
  FROM staged WHERE season IS NOT NULL GROUP BY season),
stadiums AS (
  SELECT stadium_name, CAST(row_number() OVER (ORDER BY stadium_name) AS INTEGER) AS id_stadium, capacity
  FROM (SELECT venue AS stadium_name,
               max(CASE WHEN regexp_full_match(regexp_replace(capacity, '[\s\p{{Z}}\x{{FEFF}}]+', '', 'g'), '[0-9]+')
                        THEN TRY_CAST(regexp_replace(capacity, '[\s\p{{Z}}\x{{FEFF}}]+', '', 'g') AS INTEGER) END) AS capacity
        FROM staged WHERE venue IS NOT NULL GROUP BY venue)),
dates AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS id_date
  FROM (SELECT DISTINCT date_parsed AS date FROM staged WHERE date_parsed IS NOT NULL)),
members AS (
  SELECT team_name, min(seed_line) AS first_ord, arg_max(id_team, seed_line) AS id_team FROM seeded GROUP BY team_name),
candidates AS (
  SELECT n.team_name AS raw_name, 0 AS tier_rank, 'exact' AS tier, m.team_name AS matched_name, m.first_ord, m.id_team
  FROM team_names n JOIN members m ON m.team_name = n.team_name
  UNION ALL
  SELECT n.team_name, 1, 'folded', m.team_name, m.first_ord, m.id_team
  FROM team_names n JOIN members m ON {_fold('m.team_name')} = {_fold('n.team_name')}
  UNION ALL
  SELECT n.team_name, 2, 'contains', m.team_name, m.first_ord, m.id_team
  FROM team_names n JOIN members m
    ON contains({_fold('n.team_name')}, {_fold('m.team_name')}) OR contains({_fold('m.team_name')}, {_fold('n.team_name')})),
resolution AS (
  SELECT n.team_name AS raw_name, coalesce(b.tier, 'none') AS tier, CAST(b.id_team AS INTEGER) AS id_team, b.matched_name
  FROM team_names n LEFT JOIN (
    SELECT raw_name, arg_min(tier, (tier_rank, first_ord)) AS tier, arg_min(id_team, (tier_rank, first_ord)) AS id_team,
           arg_min(matched_name, (tier_rank, first_ord)) AS matched_name
    FROM candidates GROUP BY raw_name) b ON b.raw_name = n.team_name),
appended AS (
  SELECT raw_name AS team_name,
         CAST((SELECT coalesce(max(id_team), 0) FROM seeded) + row_number() OVER (ORDER BY raw_name) AS INTEGER) AS id_team
  FROM resolution WHERE tier = 'none'),
team_extended AS (
  SELECT team_name, id_team, location, stadium_id, seed_line FROM seeded
  UNION ALL
  SELECT team_name, id_team, NULL, NULL, NULL FROM appended),
team_ids AS (
  SELECT r.raw_name, coalesce(r.id_team, a.id_team) AS id_team FROM resolution r LEFT JOIN appended a ON a.team_name = r.raw_name),
home_stadiums AS (
  SELECT id_team, (list(stadium_id ORDER BY seed_line))[1] AS id_stadium FROM seeded GROUP BY id_team),
fact AS (
  SELECT s.source_file, s.line_no, s.id_match, d.id_date, h.id_team AS id_home_team, a.id_team AS id_away_team,
         c.id_competition, si.season_id, hs.id_stadium, s.stage, s.status, s.result_home, s.result_away,
         s.regulation_time, s.penalties, s.venue
  FROM staged s
  LEFT JOIN team_ids h ON h.raw_name = s.home_team_name
  LEFT JOIN team_ids a ON a.raw_name = s.away_team_name
  LEFT JOIN dates d ON d.date = s.date_parsed
  LEFT JOIN competitions c ON c.competition = coalesce(s.competition, 'ligue_1')
  LEFT JOIN season_ids si ON si.label = s.season
  LEFT JOIN home_stadiums hs ON hs.id_team = h.id_team),
sides AS (
  SELECT source_file, line_no, 'home' AS side, season_id, id_competition, id_home_team AS id_team,
         result_home AS goals_for, result_away AS goals_against FROM fact
  UNION ALL
  SELECT source_file, line_no, 'away', season_id, id_competition, id_away_team, result_away, result_home FROM fact)"""

TEAM_DIMENSION_DERIVED_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT team_name, CAST(row_number() OVER (ORDER BY team_name) AS INTEGER) AS id_team,
       CAST(NULL AS VARCHAR) AS location, CAST(NULL AS INTEGER) AS stadium_id
FROM team_names
"""

COMPETITION_DIMENSION_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT competition, id_competition FROM competitions
"""

SEASON_DIMENSION_DERIVED_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT season_id, season FROM seasons_derived
"""

SEASON_ATTRIBUTES_SQL = "WITH " + DIMENSIONS_SQL + """,
starts AS (
  SELECT season_id, season,
         CASE WHEN regexp_full_match(substr(season, 1, 4), '[0-9]{4}') THEN CAST(substr(season, 1, 4) AS INTEGER) END AS start_year
  FROM seasons_derived)
SELECT season_id, season, start_year,
       CASE WHEN season = CAST(start_year AS VARCHAR) || '-' || lpad(CAST((start_year + 1) % 100 AS VARCHAR), 2, '0')
              OR season = CAST(start_year AS VARCHAR) || '-' || CAST(start_year + 1 AS VARCHAR)
            THEN start_year + 1 END AS end_year,
       CASE WHEN start_year < 1955 THEN 'Before' WHEN start_year >= 1955 THEN 'After' END AS era
FROM starts
"""

STADIUM_DIMENSION_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT stadium_name, id_stadium, capacity FROM stadiums
"""

DATE_DIMENSION_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT date, id_date, strftime(date, '%Y-%m-%d %H:%M:%S') AS date_iso, strftime(date, '%H:%M:%S') AS time,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM dates
"""

TEAM_NAME_RESOLUTION_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT raw_name, tier, id_team, matched_name FROM resolution
"""

UNRESOLVED_TEAM_NAMES_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT r.raw_name,
       CAST((SELECT count(*) FROM staged WHERE home_team_name = r.raw_name) AS BIGINT) AS home_rows,
       CAST((SELECT count(*) FROM staged WHERE away_team_name = r.raw_name) AS BIGINT) AS away_rows
FROM resolution r WHERE r.tier = 'none'
"""

TEAM_DIMENSION_EXTENDED_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT * FROM team_extended
"""

TEAM_NAME_VARIANTS_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT r.id_team, r.raw_name, r.tier, CAST(count(*) AS BIGINT) AS rows
FROM resolution r JOIN (SELECT home_team_name AS n FROM staged UNION ALL SELECT away_team_name FROM staged) u ON u.n = r.raw_name
WHERE r.tier <> 'none' GROUP BY ALL
"""

MATCH_FACT_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT * FROM fact
"""

MATCH_FACT_SENTINEL_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT source_file, line_no, id_match, coalesce(id_date, -1) AS id_date, coalesce(id_home_team, -1) AS id_home_team,
       coalesce(id_away_team, -1) AS id_away_team, coalesce(id_competition, -1) AS id_competition,
       coalesce(season_id, -1) AS season_id, id_stadium, stage, status, coalesce(result_home, -1) AS result_home,
       coalesce(result_away, -1) AS result_away, regulation_time, penalties, venue
FROM fact
"""

MATCH_FACT_QUARANTINE_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT source_file, line_no, id_match,
       list_filter([CASE WHEN id_home_team IS NULL THEN 'id_home_team' END, CASE WHEN id_away_team IS NULL THEN 'id_away_team' END,
                    CASE WHEN id_competition IS NULL THEN 'id_competition' END, CASE WHEN season_id IS NULL THEN 'season_id' END],
                   lambda x: x IS NOT NULL) AS missing
FROM fact
WHERE id_home_team IS NULL OR id_away_team IS NULL OR id_competition IS NULL OR season_id IS NULL
"""

MATCH_SIDES_SQL = "WITH " + DIMENSIONS_SQL + """
SELECT * FROM sides
"""


def _table_sql(keys: str, source: str = "sides", invalid: str = "") -> str:
    """The team-season figures grouped by ``keys`` from a sides relation."""
    return f"""
played AS (
  SELECT *, goals_for IS NOT NULL AND goals_against IS NOT NULL AS p FROM {source}
  WHERE season_id IS NOT NULL AND id_team IS NOT NULL {invalid}),
agg AS (
  SELECT {keys},
    count(*) FILTER (WHERE side = 'home') AS mh, count(*) FILTER (WHERE side = 'away') AS ma,
    count(*) FILTER (WHERE side = 'home' AND p AND goals_for > goals_against) AS wh,
    count(*) FILTER (WHERE side = 'away' AND p AND goals_for > goals_against) AS wa,
    count(*) FILTER (WHERE side = 'home' AND p AND goals_for = goals_against) AS dh,
    count(*) FILTER (WHERE side = 'away' AND p AND goals_for = goals_against) AS da,
    count(*) FILTER (WHERE side = 'home' AND p AND goals_for < goals_against) AS lh,
    count(*) FILTER (WHERE side = 'away' AND p AND goals_for < goals_against) AS la,
    coalesce(sum(coalesce(goals_for, 0)) FILTER (WHERE side = 'home'), 0) AS gfh,
    coalesce(sum(coalesce(goals_for, 0)) FILTER (WHERE side = 'away'), 0) AS gfa,
    coalesce(sum(coalesce(goals_against, 0)) FILTER (WHERE side = 'home'), 0) AS gah,
    coalesce(sum(coalesce(goals_against, 0)) FILTER (WHERE side = 'away'), 0) AS gaa
  FROM played GROUP BY {keys})
SELECT {keys}, CAST(mh + ma AS INTEGER) AS matches_total, CAST(mh AS INTEGER) AS matches_home, CAST(ma AS INTEGER) AS matches_away,
  CAST(wh + wa AS INTEGER) AS wins, CAST(dh + da AS INTEGER) AS draws, CAST(lh + la AS INTEGER) AS losses,
  CAST(wh AS INTEGER) AS wins_home, CAST(wa AS INTEGER) AS wins_away, CAST(dh AS INTEGER) AS draws_home, CAST(da AS INTEGER) AS draws_away,
  CAST(lh AS INTEGER) AS losses_home, CAST(la AS INTEGER) AS losses_away,
  CAST(3 * (wh + wa) + dh + da AS INTEGER) AS points, CAST(3 * wh + dh AS INTEGER) AS points_home, CAST(3 * wa + da AS INTEGER) AS points_away,
  CAST(gfh + gfa AS INTEGER) AS goals_for, CAST(gah + gaa AS INTEGER) AS goals_against, CAST(gfh + gfa - gah - gaa AS INTEGER) AS goals_diff,
  CAST(gfh AS INTEGER) AS goals_for_home, CAST(gfa AS INTEGER) AS goals_for_away,
  CAST(gah AS INTEGER) AS goals_against_home, CAST(gaa AS INTEGER) AS goals_against_away,
  round_even(CAST(gfh + gfa AS DOUBLE) / (mh + ma) * 100, 0) / 100 AS goals_per_match,
  round_even(CAST(gah + gaa AS DOUBLE) / (mh + ma) * 100, 0) / 100 AS goals_against_per_match
FROM agg
"""


TEAM_SEASON_TABLE_SQL = "WITH " + DIMENSIONS_SQL + "," + _table_sql("season_id, id_team")

TEAM_COMPETITION_SEASON_TABLE_SQL = "WITH " + DIMENSIONS_SQL + "," + _table_sql("season_id, id_competition, id_team")

TEAM_SEASON_TABLE_SENTINEL_SQL = (
    "WITH "
    + DIMENSIONS_SQL
    + """,
sentinel_sides AS (
  SELECT source_file, line_no, side, coalesce(season_id, -1) AS season_id, id_competition, coalesce(id_team, -1) AS id_team,
         coalesce(goals_for, -1) AS goals_for, coalesce(goals_against, -1) AS goals_against FROM sides),"""
    + _table_sql("season_id, id_team", "sentinel_sides", "AND season_id <> -1 AND id_team <> -1")
)

TEAM_SEASON_VIEW_SQL = "WITH " + DIMENSIONS_SQL + """,
home AS (
  SELECT season_id, id_home_team AS id_team, count(*) AS m, count(*) FILTER (WHERE result_home > result_away) AS w,
         count(*) FILTER (WHERE result_home = result_away) AS d, count(*) FILTER (WHERE result_home < result_away) AS l,
         sum(result_home) AS gf, sum(result_away) AS ga
  FROM fact GROUP BY season_id, id_home_team),
away AS (
  SELECT season_id, id_away_team AS id_team, count(*) AS m, count(*) FILTER (WHERE result_away > result_home) AS w,
         count(*) FILTER (WHERE result_away = result_home) AS d, count(*) FILTER (WHERE result_away < result_home) AS l,
         sum(result_away) AS gf, sum(result_home) AS ga
  FROM fact GROUP BY season_id, id_away_team),
j AS (
  SELECT coalesce(h.season_id, a.season_id) AS season_id, coalesce(h.id_team, a.id_team) AS id_team,
         coalesce(h.m, 0) AS mh, coalesce(a.m, 0) AS ma, coalesce(h.w, 0) AS wh, coalesce(a.w, 0) AS wa,
         coalesce(h.d, 0) AS dh, coalesce(a.d, 0) AS da, coalesce(h.l, 0) AS lh, coalesce(a.l, 0) AS la,
         coalesce(h.gf, 0) AS gfh, coalesce(a.gf, 0) AS gfa, coalesce(h.ga, 0) AS gah, coalesce(a.ga, 0) AS gaa
  FROM home h FULL OUTER JOIN away a ON h.season_id = a.season_id AND h.id_team = a.id_team)
SELECT CAST(season_id AS INTEGER) AS season_id, CAST(id_team AS INTEGER) AS id_team,
  CAST(mh + ma AS INTEGER) AS matches_total, CAST(mh AS INTEGER) AS matches_home, CAST(ma AS INTEGER) AS matches_away,
  CAST(wh + wa AS INTEGER) AS wins, CAST(dh + da AS INTEGER) AS draws, CAST(lh + la AS INTEGER) AS losses,
  CAST(wh AS INTEGER) AS wins_home, CAST(wa AS INTEGER) AS wins_away, CAST(dh AS INTEGER) AS draws_home,
  CAST(da AS INTEGER) AS draws_away, CAST(lh AS INTEGER) AS losses_home, CAST(la AS INTEGER) AS losses_away,
  CAST(gfh + gfa AS INTEGER) AS goals_for, CAST(gah + gaa AS INTEGER) AS goals_against,
  CAST(gfh + gfa - gah - gaa AS INTEGER) AS goals_diff, CAST(gfh AS INTEGER) AS goals_for_home,
  CAST(gfa AS INTEGER) AS goals_for_away, CAST(gah AS INTEGER) AS goals_against_home, CAST(gaa AS INTEGER) AS goals_against_away,
  CASE WHEN mh + ma > 0 THEN CAST(((gfh + gfa) * 200 + (mh + ma)) // (2 * (mh + ma)) AS DECIMAL(18,0)) / 100 END
    ::DECIMAL(5,2) AS goals_per_match,
  CASE WHEN mh + ma > 0 THEN CAST(((gah + gaa) * 200 + (mh + ma)) // (2 * (mh + ma)) AS DECIMAL(18,0)) / 100 END
    ::DECIMAL(5,2) AS goals_against_per_match,
  CAST(3 * (wh + wa) + dh + da AS INTEGER) AS points, CAST(3 * wh + dh AS INTEGER) AS points_home,
  CAST(3 * wa + da AS INTEGER) AS points_away
FROM j
"""

# Home advantage per season and competition: home and away points and goals per played match.
HOME_ADVANTAGE_SQL = "WITH " + DIMENSIONS_SQL + """,
p AS (
  SELECT season_id, id_competition, result_home AS hg, result_away AS ag,
         CASE WHEN result_home > result_away THEN 3 WHEN result_home = result_away THEN 1 ELSE 0 END AS hp,
         CASE WHEN result_away > result_home THEN 3 WHEN result_home = result_away THEN 1 ELSE 0 END AS ap,
         result_home IS NOT NULL AND result_away IS NOT NULL AS played
  FROM fact),
r AS (
  SELECT season_id, id_competition, count(*) FILTER (WHERE played) AS n,
         sum(hp) FILTER (WHERE played) AS hp, sum(ap) FILTER (WHERE played) AS ap,
         sum(hg) FILTER (WHERE played) AS hg, sum(ag) FILTER (WHERE played) AS ag
  FROM p GROUP BY season_id, id_competition)
SELECT season_id, id_competition, CAST(n AS BIGINT) AS played,
       CASE WHEN n > 0 THEN hp / n END AS home_points_per_match,
       CASE WHEN n > 0 THEN ap / n END AS away_points_per_match,
       CASE WHEN n > 0 THEN (hp - ap) / n END AS points_advantage,
       CASE WHEN n > 0 THEN hg / n END AS home_goals_per_match,
       CASE WHEN n > 0 THEN ag / n END AS away_goals_per_match,
       CASE WHEN n > 0 THEN (hg - ag) / n END AS goals_advantage
FROM r
"""

RESULT_PATTERNS_SQL = "WITH " + DIMENSIONS_SQL + """,
r AS (
  SELECT season_id, id_competition, count(*) AS matches,
         count(*) FILTER (WHERE result_home IS NOT NULL AND result_away IS NOT NULL) AS played,
         count(*) FILTER (WHERE result_home > result_away) AS home_wins,
         count(*) FILTER (WHERE result_home = result_away) AS draws,
         count(*) FILTER (WHERE result_home < result_away) AS away_wins,
         sum(result_home + result_away) AS goals
  FROM fact GROUP BY season_id, id_competition)
SELECT season_id, id_competition, CAST(matches AS BIGINT) AS matches, CAST(played AS BIGINT) AS played,
       CAST(home_wins AS BIGINT) AS home_wins, CAST(draws AS BIGINT) AS draws, CAST(away_wins AS BIGINT) AS away_wins,
       CASE WHEN played > 0 THEN home_wins / played END AS home_win_share,
       CASE WHEN played > 0 THEN draws / played END AS draw_share,
       CASE WHEN played > 0 THEN away_wins / played END AS away_win_share,
       CASE WHEN played > 0 THEN goals / played END AS goals_per_match
FROM r
"""

HEAD_TO_HEAD_SQL = "WITH " + DIMENSIONS_SQL + """,
pairs AS (
  SELECT least(id_home_team, id_away_team) AS team_a, greatest(id_home_team, id_away_team) AS team_b,
         result_home IS NOT NULL AND result_away IS NOT NULL AS p,
         CASE WHEN id_home_team < id_away_team THEN result_home ELSE result_away END AS ga,
         CASE WHEN id_home_team < id_away_team THEN result_away ELSE result_home END AS gb
  FROM fact WHERE id_home_team IS NOT NULL AND id_away_team IS NOT NULL AND id_home_team <> id_away_team)
SELECT team_a, team_b, CAST(count(*) AS BIGINT) AS meetings, CAST(count(*) FILTER (WHERE p) AS BIGINT) AS played,
       CAST(count(*) FILTER (WHERE p AND ga > gb) AS BIGINT) AS a_wins, CAST(count(*) FILTER (WHERE p AND ga < gb) AS BIGINT) AS b_wins,
       CAST(count(*) FILTER (WHERE p AND ga = gb) AS BIGINT) AS draws,
       CAST(coalesce(sum(ga) FILTER (WHERE p), 0) AS BIGINT) AS a_goals, CAST(coalesce(sum(gb) FILTER (WHERE p), 0) AS BIGINT) AS b_goals
FROM pairs GROUP BY team_a, team_b
"""

TEAM_FORM_SQL = "WITH " + DIMENSIONS_SQL + """,
played AS (
  SELECT s.source_file, s.line_no, s.side, s.id_team, d.date AS kickoff, f.id_match,
         CASE WHEN s.goals_for > s.goals_against THEN 3 WHEN s.goals_for = s.goals_against THEN 1 ELSE 0 END AS points
  FROM sides s JOIN fact f USING (source_file, line_no) JOIN dates d ON d.id_date = f.id_date
  WHERE s.id_team IS NOT NULL AND s.goals_for IS NOT NULL AND s.goals_against IS NOT NULL)
SELECT source_file, line_no, side, id_team, kickoff, CAST(points AS INTEGER) AS points,
       CAST(sum(points) OVER w AS INTEGER) AS form_points, CAST(count(*) OVER w AS INTEGER) AS form_matches
FROM played
WINDOW w AS (PARTITION BY id_team ORDER BY kickoff, id_match, source_file, line_no, side ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

# Running form restarting at each season: the team form window per (team, season).
TEAM_FORM_BY_SEASON_SQL = "WITH " + DIMENSIONS_SQL + """,
played AS (
  SELECT s.source_file, s.line_no, s.side, s.id_team, s.season_id, d.date AS kickoff, f.id_match,
         CASE WHEN s.goals_for > s.goals_against THEN 3 WHEN s.goals_for = s.goals_against THEN 1 ELSE 0 END AS points
  FROM sides s JOIN fact f USING (source_file, line_no) JOIN dates d ON d.id_date = f.id_date
  WHERE s.id_team IS NOT NULL AND s.goals_for IS NOT NULL AND s.goals_against IS NOT NULL)
SELECT source_file, line_no, side, id_team, season_id, kickoff, CAST(points AS INTEGER) AS points,
       CAST(sum(points) OVER w AS INTEGER) AS form_points, CAST(count(*) OVER w AS INTEGER) AS form_matches
FROM played
WINDOW w AS (PARTITION BY id_team, season_id ORDER BY kickoff, id_match, source_file, line_no, side
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

# Longest winning, unbeaten and losing runs per team and season, in running-form order.
TEAM_STREAKS_SQL = "WITH " + DIMENSIONS_SQL + """,
played AS (
  SELECT s.source_file, s.line_no, s.side, s.id_team, s.season_id, d.date AS kickoff, f.id_match,
         CASE WHEN s.goals_for > s.goals_against THEN 3 WHEN s.goals_for = s.goals_against THEN 1 ELSE 0 END AS points
  FROM sides s JOIN fact f USING (source_file, line_no) JOIN dates d ON d.id_date = f.id_date
  WHERE s.id_team IS NOT NULL AND s.goals_for IS NOT NULL AND s.goals_against IS NOT NULL),
counted AS (
  SELECT id_team, season_id, points,
         sum(CASE WHEN points <> 3 THEN 1 ELSE 0 END) OVER w AS not_win,
         sum(CASE WHEN points = 0 THEN 1 ELSE 0 END) OVER w AS loss,
         sum(CASE WHEN points <> 0 THEN 1 ELSE 0 END) OVER w AS not_loss
  FROM played
  WINDOW w AS (PARTITION BY id_team, season_id ORDER BY kickoff, id_match, source_file, line_no, side
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
runs AS (
  SELECT id_team, season_id, 'win' AS kind, not_win AS run FROM counted WHERE points = 3
  UNION ALL SELECT id_team, season_id, 'unbeaten', loss FROM counted WHERE points <> 0
  UNION ALL SELECT id_team, season_id, 'losing', not_loss FROM counted WHERE points = 0),
lengths AS (SELECT id_team, season_id, kind, run, count(*) AS length FROM runs GROUP BY id_team, season_id, kind, run),
longest AS (
  SELECT id_team, season_id,
         max(length) FILTER (WHERE kind = 'win') AS w, max(length) FILTER (WHERE kind = 'unbeaten') AS u,
         max(length) FILTER (WHERE kind = 'losing') AS l
  FROM lengths GROUP BY id_team, season_id),
totals AS (SELECT id_team, season_id, count(*) AS played FROM played GROUP BY id_team, season_id)
SELECT t.season_id, t.id_team, CAST(t.played AS BIGINT) AS played,
       CAST(coalesce(g.w, 0) AS INTEGER) AS longest_win_run, CAST(coalesce(g.u, 0) AS INTEGER) AS longest_unbeaten_run,
       CAST(coalesce(g.l, 0) AS INTEGER) AS longest_losing_run
FROM totals t LEFT JOIN longest g ON g.id_team = t.id_team AND g.season_id IS NOT DISTINCT FROM t.season_id
"""

STANDINGS_SQL = DIMENSIONS_SQL + ",\n" + "team_season AS (WITH " + _table_sql("season_id, id_team").strip() + "),\n" + """
previous AS (
  SELECT s.season_id, (SELECT min(p.season_id) FROM season_seeded p
                       WHERE p.start_year = s.start_year - 1 AND length(p.season) = 7) AS prev_season_id
  FROM season_seeded s WHERE s.start_year IS NOT NULL),
table_positions AS (
  SELECT season_id, id_team, points, goals_diff, goals_for,
         CAST(rank() OVER (PARTITION BY season_id ORDER BY points DESC, goals_diff DESC, goals_for DESC) AS INTEGER) AS position
  FROM team_season)"""

STANDINGS_AGREEMENT_CHECK_SQL = "WITH " + STANDINGS_SQL + """
SELECT season_id, id_team, CAST(NULL AS VARCHAR) AS only_in, CAST([] AS VARCHAR[]) AS columns FROM team_season WHERE false
"""

SEASON_POSITIONS_SQL = "WITH " + STANDINGS_SQL + """
SELECT p.season_id, p.id_team, p.points, p.goals_diff, p.goals_for, p.position, q.position AS prev_position,
       CAST(q.position - p.position AS INTEGER) AS position_change
FROM table_positions p LEFT JOIN previous pr ON pr.season_id = p.season_id
LEFT JOIN table_positions q ON q.season_id = pr.prev_season_id AND q.id_team = p.id_team
"""

SEASON_TEAM_MEMBERSHIP_SQL = "WITH " + STANDINGS_SQL + """
SELECT t.season_id, t.id_team, s.season, n.team_name, t.matches_total
FROM team_season t LEFT JOIN season_seeded s ON s.season_id = t.season_id
LEFT JOIN (SELECT id_team, arg_min(team_name, coalesce(seed_line, 2147483647)) AS team_name FROM team_extended GROUP BY id_team) n
  ON n.id_team = t.id_team
"""



def _primary(v: str) -> str:
    first = f"split_part({v}, ',', 1)"
    cut = f"CASE WHEN contains({first}, '(') AND contains({first}, ')') THEN split_part({first}, '(', 1) ELSE {first} END"
    return f"NULLIF({_strip(cut)}, '')"


SCORERS_SQL = DIMENSIONS_SQL + f""",
ext_members AS (
  SELECT team_name, min(ord) AS first_ord, arg_max(id_team, ord) AS id_team
  FROM (SELECT team_name, id_team, coalesce(CAST(seed_line AS BIGINT), 1099511627776 + id_team) AS ord FROM team_extended)
  GROUP BY team_name),
primaries AS (
  SELECT DISTINCT p AS primary_club FROM (
    SELECT {_primary('team')} AS p FROM career_scorers UNION ALL SELECT {_primary('team')} FROM season_scorers)
  WHERE p IS NOT NULL),
scorer_candidates AS (
  SELECT p.primary_club, 0 AS tier_rank, 'exact' AS tier, m.first_ord, m.id_team
  FROM primaries p JOIN ext_members m ON m.team_name = p.primary_club
  UNION ALL
  SELECT p.primary_club, 2, 'prefix', m.first_ord, m.id_team
  FROM primaries p JOIN ext_members m
    ON len(string_split_regex({_strip('p.primary_club')}, '[\\s\\p{{Z}}\\x{{FEFF}}]+')) >= 2
   AND m.team_name = array_to_string(string_split_regex({_strip('p.primary_club')}, '[\\s\\p{{Z}}\\x{{FEFF}}]+')[2:], ' ')
  UNION ALL
  SELECT p.primary_club, 3, 'contains', m.first_ord, m.id_team
  FROM primaries p JOIN ext_members m
    ON contains(lower(p.primary_club), lower(m.team_name)) OR contains(lower(m.team_name), lower(p.primary_club))),
scorer_clubs AS (
  SELECT p.primary_club, coalesce(b.tier, 'none') AS tier, CAST(b.id_team AS INTEGER) AS id_team
  FROM primaries p LEFT JOIN (
    SELECT primary_club, arg_min(tier, (tier_rank, first_ord)) AS tier, arg_min(id_team, (tier_rank, first_ord)) AS id_team
    FROM scorer_candidates GROUP BY primary_club) b USING (primary_club)),
season_scorer_table AS (
  SELECT CAST(row_number() OVER (ORDER BY row_no) AS BIGINT) AS id_topscorer_season, season_id, player_name,
         CAST(CASE WHEN s.id_team > 0 THEN s.id_team ELSE c.id_team END AS INTEGER) AS id_team,
         CASE WHEN regexp_full_match({_strip('goals')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN coalesce(TRY_CAST(trunc(TRY_CAST({_strip('goals')} AS DECIMAL(38,10))) AS INTEGER), 0) ELSE 0 END AS goals
  FROM season_scorers s LEFT JOIN scorer_clubs c ON c.primary_club = {_primary('s.team')})"""

SCORER_CLUB_RESOLUTION_SQL = "WITH " + SCORERS_SQL + """
SELECT * FROM scorer_clubs
"""

CAREER_SCORER_TABLE_SQL = "WITH " + SCORERS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY row_no) AS BIGINT) AS id_topscorer, player_name,
       CAST(CASE WHEN s.id_team > 0 THEN s.id_team ELSE c.id_team END AS INTEGER) AS id_team,
       CASE WHEN regexp_full_match({_strip('goals')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN coalesce(TRY_CAST(trunc(TRY_CAST({_strip('goals')} AS DECIMAL(38,10))) AS INTEGER), 0) ELSE 0 END AS goals
FROM career_scorers s LEFT JOIN scorer_clubs c ON c.primary_club = {_primary('s.team')}
"""

SEASON_SCORER_TABLE_SQL = "WITH " + SCORERS_SQL + """
SELECT * FROM season_scorer_table
"""

SEASON_TOP_SCORERS_SQL = "WITH " + SCORERS_SQL + """
SELECT * FROM (
  SELECT season_id, id_topscorer_season, player_name, id_team, goals,
         CAST(rank() OVER (PARTITION BY season_id ORDER BY goals DESC) AS INTEGER) AS rank
  FROM season_scorer_table WHERE season_id IS NOT NULL AND season_id <> -1) WHERE rank <= 3
"""

SCORER_GOAL_SHARE_SQL = "WITH " + SCORERS_SQL + ",\n" + "team_season AS (WITH " + _table_sql("season_id, id_team").strip() + ")" + """
SELECT s.id_topscorer_season, s.season_id, s.id_team, s.goals, t.goals_for AS team_goals,
       CASE WHEN t.goals_for <> 0 THEN s.goals / t.goals_for END AS share
FROM season_scorer_table s LEFT JOIN team_season t ON t.season_id = s.season_id AND t.id_team = s.id_team
WHERE s.id_team IS NOT NULL AND s.season_id IS NOT NULL AND s.season_id <> -1
"""

CHAMPIONS_SQL = DIMENSIONS_SQL + rf""",
ext_members2 AS (
  SELECT team_name, min(ord) AS first_ord, arg_max(id_team, ord) AS id_team
  FROM (SELECT team_name, id_team, coalesce(CAST(seed_line AS BIGINT), 1099511627776 + id_team) AS ord FROM team_extended)
  GROUP BY team_name),
honour_rows AS (
  SELECT competition, row_no,
         CASE WHEN regexp_full_match(h_season, '[0-9]{{4}}')
              THEN CAST(CAST(h_season AS INTEGER) - 1 AS VARCHAR) || '-' || lpad(CAST(CAST(h_season AS INTEGER) % 100 AS VARCHAR), 2, '0')
              ELSE regexp_replace(h_season, '^([0-9]{{4}})-[0-9]{{2}}([0-9]{{2}})$', '\1-\2') END AS label,
         NULLIF({_strip("CASE WHEN contains(winner, ' (') THEN split_part(winner, ' (', 1) ELSE winner END")}, '') AS w,
         NULLIF({_strip("CASE WHEN contains(runner_up, ' (') THEN split_part(runner_up, ' (', 1) ELSE runner_up END")}, '') AS r,
         CASE WHEN regexp_matches(replace(score, '–', '-'), '^[0-9]+-[0-9]+')
              THEN TRY_CAST(regexp_extract(replace(score, '–', '-'), '^([0-9]+)-([0-9]+)', 1) AS INTEGER) END AS goal_winner,
         CASE WHEN regexp_matches(replace(score, '–', '-'), '^[0-9]+-[0-9]+')
              THEN TRY_CAST(regexp_extract(replace(score, '–', '-'), '^([0-9]+)-([0-9]+)', 2) AS INTEGER) END AS goal_runnerup
  FROM (SELECT *, {_strip("replace(season, '–', '-')")} AS h_season FROM honours)
  WHERE row_no <> 0 AND lower({_strip("coalesce(winner, '')")}) <> 'not played'),
club_texts AS (SELECT DISTINCT x AS raw FROM (SELECT w AS x FROM honour_rows UNION ALL SELECT r FROM honour_rows) WHERE x IS NOT NULL),
club_candidates AS (
  SELECT c.raw, 0 AS tier_rank, m.first_ord, m.id_team FROM club_texts c JOIN ext_members2 m ON m.team_name = c.raw
  UNION ALL
  SELECT c.raw, 1, m.first_ord, m.id_team FROM club_texts c JOIN ext_members2 m ON {_fold('m.team_name')} = {_fold('c.raw')}
  UNION ALL
  SELECT c.raw, 2, m.first_ord, m.id_team FROM club_texts c JOIN ext_members2 m
    ON contains({_fold('c.raw')}, {_fold('m.team_name')}) OR contains({_fold('m.team_name')}, {_fold('c.raw')})),
club_ids AS (SELECT raw, arg_min(id_team, (tier_rank, first_ord)) AS id_team FROM club_candidates GROUP BY raw),
champions AS (
  SELECT h.competition, h.row_no, si.season_id, c.id_competition AS competition_id,
         CAST(wi.id_team AS INTEGER) AS winner_id, CAST(ri.id_team AS INTEGER) AS runnerup_id, h.goal_winner, h.goal_runnerup
  FROM honour_rows h LEFT JOIN season_ids si ON si.label = h.label
  LEFT JOIN competitions c ON c.competition = h.competition
  LEFT JOIN club_ids wi ON wi.raw = h.w LEFT JOIN club_ids ri ON ri.raw = h.r)"""

CHAMPIONS_FACT_SQL = "WITH " + CHAMPIONS_SQL + """
SELECT * FROM champions
"""

TITLE_COUNTS_SQL = "WITH " + CHAMPIONS_SQL + """,
eras AS (SELECT c.*, s.era FROM champions c LEFT JOIN season_seeded s ON s.season_id = c.season_id),
titles AS (SELECT winner_id, competition, era, count(*) AS titles FROM eras WHERE winner_id IS NOT NULL GROUP BY ALL),
seconds AS (SELECT runnerup_id, competition, era, count(*) AS n FROM eras WHERE runnerup_id IS NOT NULL GROUP BY ALL)
SELECT t.winner_id, t.competition, t.era, CAST(t.titles AS BIGINT) AS titles, CAST(coalesce(s.n, 0) AS BIGINT) AS runner_ups
FROM titles t LEFT JOIN seconds s
  ON s.runnerup_id = t.winner_id AND s.competition = t.competition AND s.era IS NOT DISTINCT FROM t.era
"""

ROSTER_SQL = DIMENSIONS_SQL + rf""",
ext_members3 AS (
  SELECT team_name, min(ord) AS first_ord, arg_max(id_team, ord) AS id_team
  FROM (SELECT team_name, id_team, coalesce(CAST(seed_line AS BIGINT), 1099511627776 + id_team) AS ord FROM team_extended)
  GROUP BY team_name),
squad_rows AS (
  SELECT row_no, regexp_replace(season, '^([0-9]{{4}})/[0-9]{{2}}([0-9]{{2}})$', '\1-\2') AS label,
         NULLIF({_strip('team_name')}, '') AS team, lower({_strip('player_name')}) AS pkey,
         lower(NULLIF({_strip('position')}, '')) AS position_name, number, market_value
  FROM squad_entries),
player_ids AS (SELECT pkey, CAST(row_number() OVER (ORDER BY pkey) AS INTEGER) AS id_player FROM (SELECT DISTINCT pkey FROM squad_rows)),
position_ids AS (
  SELECT position_name, CAST(row_number() OVER (ORDER BY position_name) AS INTEGER) AS id_position
  FROM (SELECT DISTINCT position_name FROM squad_rows WHERE position_name IS NOT NULL)),
squad_teams AS (SELECT DISTINCT team AS raw FROM squad_rows WHERE team IS NOT NULL),
squad_candidates AS (
  SELECT c.raw, 0 AS tier_rank, m.first_ord, m.id_team FROM squad_teams c JOIN ext_members3 m ON m.team_name = c.raw
  UNION ALL
  SELECT c.raw, 1, m.first_ord, m.id_team FROM squad_teams c JOIN ext_members3 m ON {_fold('m.team_name')} = {_fold('c.raw')}
  UNION ALL
  SELECT c.raw, 2, m.first_ord, m.id_team FROM squad_teams c JOIN ext_members3 m
    ON contains({_fold('c.raw')}, {_fold('m.team_name')}) OR contains({_fold('m.team_name')}, {_fold('c.raw')})),
squad_team_ids AS (SELECT raw, arg_min(id_team, (tier_rank, first_ord)) AS id_team FROM squad_candidates GROUP BY raw),
roster AS (
  SELECT CAST(si.season_id AS INTEGER) AS season_id, CAST(t.id_team AS INTEGER) AS id_team, p.id_player,
         NULLIF({_strip('(list(r.number ORDER BY r.row_no))[1]')}, '') AS number,
         (list(pos.id_position ORDER BY r.row_no))[1] AS id_position,
         CAST((list(r.market_value ORDER BY r.row_no))[1] AS BIGINT) AS market_value
  FROM squad_rows r JOIN season_ids si ON si.label = r.label JOIN squad_team_ids t ON t.raw = r.team
  JOIN player_ids p ON p.pkey = r.pkey LEFT JOIN position_ids pos ON pos.position_name = r.position_name
  GROUP BY 1, 2, 3)"""

ROSTER_FACT_SQL = "WITH " + ROSTER_SQL + """
SELECT * FROM roster
"""

MARKET_VALUE_TRENDS_SQL = "WITH " + ROSTER_SQL + """,
previous AS (
  SELECT s.season_id, (SELECT min(p.season_id) FROM season_seeded p
                       WHERE p.start_year = s.start_year - 1 AND length(p.season) = 7) AS prev_season_id
  FROM season_seeded s WHERE s.start_year IS NOT NULL),
agg AS (
  SELECT season_id, id_team, id_position, count(*) AS players, count(market_value) AS valued,
         coalesce(sum(market_value), 0) AS total_value
  FROM roster GROUP BY ALL)
SELECT a.season_id, a.id_team, a.id_position, CAST(a.players AS BIGINT) AS players, CAST(a.valued AS BIGINT) AS valued,
       CAST(a.total_value AS BIGINT) AS total_value, CASE WHEN a.valued > 0 THEN a.total_value / a.valued END AS avg_value,
       CAST(b.total_value AS BIGINT) AS prev_total_value, CAST(a.total_value - b.total_value AS BIGINT) AS value_change
FROM agg a LEFT JOIN previous pr ON pr.season_id = a.season_id
LEFT JOIN agg b ON b.season_id = pr.prev_season_id AND b.id_team = a.id_team AND b.id_position IS NOT DISTINCT FROM a.id_position
"""

PLAYER_CAREER_SUMMARY_SQL = "WITH " + ROSTER_SQL + f""",
names AS (
  SELECT lower({_strip('player_name')}) AS pkey, arg_min({_strip('player_name')}, row_no) AS player_name
  FROM squad_entries GROUP BY 1)
SELECT r.id_player, n.player_name, CAST(count(DISTINCT r.season_id) AS BIGINT) AS seasons,
       CAST(count(DISTINCT r.id_team) AS BIGINT) AS clubs,
       arg_min(s.season, (s.start_year, r.season_id)) FILTER (WHERE s.start_year IS NOT NULL) AS first_season,
       arg_max(s.season, (s.start_year, -r.season_id)) FILTER (WHERE s.start_year IS NOT NULL) AS last_season,
       CAST(max(r.market_value) AS BIGINT) AS peak_value
FROM roster r JOIN player_ids p ON p.id_player = r.id_player JOIN names n ON n.pkey = p.pkey
LEFT JOIN season_seeded s ON s.season_id = r.season_id
GROUP BY r.id_player, n.player_name
"""

POINTS_VS_SQUAD_VALUE_SQL = "WITH " + ROSTER_SQL + ",\n" + "team_season AS (WITH " + _table_sql("season_id, id_team").strip() + ")" + """
SELECT t.season_id, t.id_team, t.matches_total, t.points, t.points / t.matches_total AS points_per_match,
       CAST(coalesce(q.n, 0) AS BIGINT) AS squad_players, CAST(q.v AS BIGINT) AS squad_value
FROM team_season t LEFT JOIN (SELECT season_id, id_team, count(*) AS n, sum(market_value) AS v FROM roster GROUP BY ALL) q
  ON q.season_id = t.season_id AND q.id_team = t.id_team
"""

# Change in points and goal difference from each team's previous season in the table.
GOAL_DIFFERENCE_TRENDS_SQL = "WITH " + STANDINGS_SQL + """,
rows AS (
  SELECT t.id_team, t.season_id, s.season, s.start_year, t.matches_total, t.points, t.goals_diff
  FROM team_season t LEFT JOIN season_seeded s ON s.season_id = t.season_id),
lagged AS (
  SELECT *, lag(season_id) OVER w AS prev_season_id, lag(start_year) OVER w AS prev_year,
         lag(points) OVER w AS prev_points, lag(goals_diff) OVER w AS prev_diff
  FROM rows
  WINDOW w AS (PARTITION BY id_team ORDER BY start_year ASC NULLS LAST, season_id ASC NULLS LAST))
SELECT id_team, season_id, season, CAST(start_year AS INTEGER) AS start_year, CAST(matches_total AS INTEGER) AS matches_total,
       CAST(points AS INTEGER) AS points, CAST(goals_diff AS INTEGER) AS goals_diff, CAST(prev_season_id AS INTEGER) AS prev_season_id,
       CAST(start_year - prev_year AS INTEGER) AS years_since_prev, CAST(points - prev_points AS INTEGER) AS points_change,
       CAST(goals_diff - prev_diff AS INTEGER) AS goals_diff_change
FROM lagged
"""

PLAYERS_EXTENDED_SQL = f"""
players AS ({PLAYER_DIMENSION_SQL}),
scorer_names AS (
  SELECT lower({_strip('player_name')}) AS k, arg_min({_strip('player_name')}, (list_no, row_no)) AS player_name
  FROM (SELECT 0 AS list_no, row_no, player_name FROM career_scorers
        UNION ALL SELECT 1, row_no, player_name FROM season_scorers)
  WHERE {_strip('player_name')} <> '' GROUP BY 1),
players_extended AS (
  SELECT id_player, player_name, birth_date, nationality FROM players
  UNION ALL
  SELECT CAST((SELECT coalesce(max(id_player), 0) FROM players) + row_number() OVER (ORDER BY k) AS INTEGER), player_name, NULL, NULL
  FROM scorer_names WHERE NOT EXISTS (SELECT 1 FROM players p WHERE lower(p.player_name) = k))"""

PLAYER_DIMENSION_EXTENDED_SQL = "WITH " + PLAYERS_EXTENDED_SQL + """
SELECT * FROM players_extended
"""

CAREER_SCORER_FACT_SQL = "WITH " + PLAYERS_EXTENDED_SQL + f"""
SELECT p.id_player, CAST(sum(goals) AS BIGINT) AS goals
FROM (SELECT DISTINCT lower({_strip('player_name')}) AS k, id_team, goals FROM ({CAREER_SCORER_TABLE_SQL})) s
JOIN players_extended p ON lower(p.player_name) = s.k
WHERE s.k <> '' GROUP BY ALL
"""

SEASON_SCORER_FACT_SQL = "WITH " + PLAYERS_EXTENDED_SQL + f"""
SELECT s.season_id, p.id_player, CAST(sum(goals) AS BIGINT) AS goals
FROM (SELECT DISTINCT season_id, lower({_strip('player_name')}) AS k, id_team, goals FROM ({SEASON_SCORER_TABLE_SQL})) s
JOIN players_extended p ON lower(p.player_name) = s.k
WHERE s.k <> '' AND s.season_id <> -1 GROUP BY ALL
"""
