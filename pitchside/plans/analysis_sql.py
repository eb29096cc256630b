"""DuckDB SQL stating what the analyses on top of the warehouse tables return; see ``sql``."""

from __future__ import annotations

from pitchside.plans.sql import CHAMPIONS_SQL, DIMENSIONS_SQL, PLAYERS_EXTENDED_SQL, ROSTER_SQL, _fold, _strip, _table_sql
from pitchside.sources.feed_sql import FEED_BASE_SQL


def _statistic(side: str) -> str:
    field = _strip(f"l.fields[list_position(h.column_names, 'statistics_' || m.metric || '_{side}')]")
    text = f"regexp_replace({field}, '%$', '')"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({text} AS DOUBLE) END"


MATCH_STATISTICS_FACT_SQL = "WITH " + FEED_BASE_SQL + f""",
metrics AS (
  SELECT DISTINCT file_path, regexp_extract(n, '^statistics_(.+)_(home|away)$', 1) AS metric
  FROM (SELECT file_path, unnest(column_names) AS n FROM headers) WHERE regexp_full_match(n, 'statistics_.+_(home|away)'))
SELECT source_file, line_no, metric, home_value, away_value FROM (
  SELECT l.file_path AS source_file, CAST(l.line_no AS INTEGER) AS line_no, m.metric,
         {_statistic('home')} AS home_value, {_statistic('away')} AS away_value
  FROM fielded l JOIN headers h USING (file_path) JOIN metrics m USING (file_path)
  WHERE l.line_no >= 1 AND length(l.text) > 0)
WHERE home_value IS NOT NULL OR away_value IS NOT NULL
"""

MATCH_STADIUM_SQL = "WITH " + DIMENSIONS_SQL + """,
named AS (SELECT f.source_file, f.line_no, f.id_home_team, f.venue, s.id_stadium AS named FROM fact f LEFT JOIN stadiums s ON s.stadium_name = f.venue),
usual AS (
  SELECT id_home_team, named AS usual FROM (
    SELECT id_home_team, named, row_number() OVER (PARTITION BY id_home_team ORDER BY count(*) DESC, named) AS place
    FROM named WHERE named IS NOT NULL AND id_home_team IS NOT NULL GROUP BY id_home_team, named)
  WHERE place = 1)
SELECT n.source_file, n.line_no, coalesce(n.named, u.usual) AS id_stadium,
       CASE WHEN n.venue IS NOT NULL THEN 'venue' WHEN u.usual IS NOT NULL THEN 'home' ELSE 'none' END AS origin
FROM named n LEFT JOIN usual u ON u.id_home_team = n.id_home_team
"""

RESULTS_CUBE_SQL = "WITH " + DIMENSIONS_SQL + """,
both_sides AS (
  SELECT season_id, id_competition, id_home_team AS id_team, id_away_team AS opponent, result_home AS gf, result_away AS ga FROM fact
  UNION ALL SELECT season_id, id_competition, id_away_team, id_home_team, result_away, result_home FROM fact)
SELECT grouping(season_id) = 1 AS all_seasons, grouping(id_competition) = 1 AS all_competitions, grouping(id_team) = 1 AS all_teams,
       season_id, id_competition, id_team, count(*) AS matches, count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
       CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for, CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against,
       count(DISTINCT opponent) AS opponents
FROM both_sides WHERE id_team IS NOT NULL GROUP BY CUBE (season_id, id_competition, id_team) HAVING count(*) > 0
"""

LEAGUE_TABLE_BY_ROUND_SQL = "WITH " + DIMENSIONS_SQL + f""",
league AS (
  SELECT f.*, CAST(regexp_extract(upper({_strip('stage')}), '^ROUND ([0-9]{{1,3}})$', 1) AS INTEGER) AS round
  FROM fact f JOIN competitions c USING (id_competition)
  WHERE c.competition = 'ligue_1' AND season_id IS NOT NULL AND regexp_full_match(upper({_strip('stage')}), 'ROUND [0-9]{{1,3}}')),
both_sides AS (
  SELECT season_id, round, id_home_team AS id_team, result_home AS gf, result_away AS ga FROM league
  UNION ALL SELECT season_id, round, id_away_team, result_away, result_home FROM league),
totals AS (
  SELECT r.season_id, r.round, t.id_team, count(s.gf + s.ga) AS played,
         coalesce(sum(CASE WHEN s.gf > s.ga THEN 3 WHEN s.gf = s.ga THEN 1 ELSE 0 END), 0) AS points,
         coalesce(sum(coalesce(s.gf, 0) - coalesce(s.ga, 0)), 0) AS goals_diff, coalesce(sum(coalesce(s.gf, 0)), 0) AS goals_for
  FROM (SELECT DISTINCT season_id, round FROM league) r
  JOIN (SELECT DISTINCT season_id, id_team FROM both_sides WHERE id_team IS NOT NULL) t USING (season_id)
  LEFT JOIN both_sides s ON s.season_id = r.season_id AND s.id_team = t.id_team AND s.round <= r.round
  GROUP BY r.season_id, r.round, t.id_team),
ranked AS (SELECT *, rank() OVER (PARTITION BY season_id, round ORDER BY points DESC, goals_diff DESC, goals_for DESC) AS position FROM totals)
SELECT season_id, round, id_team, CAST(played AS BIGINT) AS played, CAST(points AS BIGINT) AS points, CAST(goals_diff AS BIGINT) AS goals_diff,
       CAST(goals_for AS BIGINT) AS goals_for, CAST(position AS INTEGER) AS position,
       CAST(lag(position) OVER (PARTITION BY season_id, id_team ORDER BY round) - position AS INTEGER) AS position_change
FROM ranked
"""

PLAYER_MERGE_CANDIDATES_SQL = "WITH " + PLAYERS_EXTENDED_SQL + f""",
folded AS (SELECT id_player, birth_date, {_fold('player_name')} AS name FROM players_extended)
SELECT a.id_player AS player_a, b.id_player AS player_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS edits
FROM folded a JOIN folded b ON a.id_player < b.id_player AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 1
WHERE coalesce(a.birth_date = b.birth_date, true)
"""

PLAYER_TRANSFERS_SQL = "WITH " + ROSTER_SQL + """,
years AS (SELECT r.*, s.start_year FROM roster r JOIN season_seeded s USING (season_id) WHERE s.start_year IS NOT NULL),
previous AS (
  SELECT *, (SELECT max(p.start_year) FROM years p WHERE p.id_player = y.id_player AND p.start_year < y.start_year) AS before FROM years y)
SELECT season_id, id_player, id_team,
       coalesce((SELECT list(DISTINCT p.id_team ORDER BY p.id_team) FROM years p
                 WHERE p.id_player = v.id_player AND p.start_year = v.before
                   AND p.id_team NOT IN (SELECT q.id_team FROM years q WHERE q.id_player = v.id_player AND q.start_year = v.start_year)), []) AS from_teams,
       CAST(start_year - before AS INTEGER) AS gap_years, market_value
FROM previous v
WHERE before IS NOT NULL AND id_team NOT IN (SELECT p.id_team FROM years p WHERE p.id_player = v.id_player AND p.start_year = v.before)
"""

CHAMPIONS_CROSSCHECK_SQL = "WITH " + CHAMPIONS_SQL + f""",
team_tables AS (WITH {_table_sql('season_id, id_competition, id_team').strip()}),
won AS (
  SELECT season_id, id_competition, id_team FROM (
    SELECT *, rank() OVER (PARTITION BY season_id ORDER BY points DESC, goals_diff DESC, goals_for DESC) AS place
    FROM team_tables JOIN competitions USING (id_competition) WHERE competition = 'ligue_1') WHERE place = 1
  UNION
  SELECT season_id, id_competition, CASE WHEN result_home > result_away THEN id_home_team WHEN result_home < result_away THEN id_away_team END
  FROM fact JOIN competitions USING (id_competition)
  WHERE competition <> 'ligue_1' AND upper({_strip('stage')}) IN ('FINAL', 'SUPER CUP')),
winners AS (SELECT season_id, id_competition, list(DISTINCT id_team ORDER BY id_team) AS teams FROM won WHERE id_team IS NOT NULL GROUP BY ALL)
SELECT c.competition, c.row_no, c.season_id, c.winner_id, coalesce(w.teams, []) AS match_winners,
       CASE WHEN w.teams IS NULL THEN 'unknown' WHEN list_contains(w.teams, c.winner_id) THEN 'agree' ELSE 'differ' END AS verdict
FROM champions c LEFT JOIN winners w ON w.season_id = c.season_id AND w.id_competition = c.competition_id
WHERE c.season_id IS NOT NULL AND c.competition_id IS NOT NULL AND c.winner_id IS NOT NULL
"""

TEAM_STATISTICS_BY_SEASON_SQL = "WITH " + DIMENSIONS_SQL + f""",
statistics AS ({MATCH_STATISTICS_FACT_SQL}),
both_sides AS (
  SELECT f.season_id, f.id_home_team AS id_team, s.metric, s.home_value AS own, s.away_value AS other FROM statistics s JOIN fact f USING (source_file, line_no)
  UNION ALL
  SELECT f.season_id, f.id_away_team, s.metric, s.away_value, s.home_value FROM statistics s JOIN fact f USING (source_file, line_no))
SELECT season_id, id_team, metric, count(*) AS matches, avg(own) AS avg_for, avg(other) AS avg_against
FROM both_sides WHERE season_id IS NOT NULL AND id_team IS NOT NULL GROUP BY season_id, id_team, metric
"""
