"""DuckDB SQL stating what the feed jobs return, over a view named ``feed_lines``.

Used as an independent reference in tests: the same rules written as SQL
(decoding, CSV fields, header names, role binding, path attributes, staging).
"""

from __future__ import annotations

from pitchside.functions.parse import MISSING_TOKENS
from pitchside.sources.feed import ROLE_CANDIDATES


def _missing(v: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in ("",) + MISSING_TOKENS)
    return f"CASE WHEN {v} IN ({tokens}) THEN NULL ELSE {v} END"


def _strip(v: str) -> str:
    return rf"regexp_replace({v}, '^\s+|\s+$', '', 'g')"


_ROLES_VALUES = ",\n    ".join(
    "('{}', [{}])".format(role, ", ".join(f"'{c}'" for c in cands)) for role, cands in ROLE_CANDIDATES
)

FEED_BASE_SQL = rf"""
files AS (
  SELECT file_path,
         bool_and(try(decode(line)) IS NOT NULL) AS utf8,
         count(*) FILTER (WHERE line_no >= 1) AS data_lines,
         bool_or(line_no = 0) AS has_header
  FROM feed_lines GROUP BY file_path),
lines AS (
  SELECT l.file_path, l.line_no, f.utf8, f.data_lines,
         regexp_replace(
           CASE WHEN f.utf8 THEN try(decode(l.line))
                ELSE list_reduce(list_transform(range(0, len(hex(l.line)), 2),
                       lambda i: chr(('0x' || substr(hex(l.line), i + 1, 2))::INTEGER)), lambda a, x: a || x, '')
           END, '\r$', '') AS text
  FROM feed_lines l JOIN files f USING (file_path)),
fielded AS (
  SELECT *,
         CASE WHEN contains(text, '"')
              THEN list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                     lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(f[2:-2], '""', '"') ELSE f END)
              ELSE string_split(text, ',') END AS fields
  FROM lines),
headers AS (
  SELECT file_path, utf8, data_lines, fields AS raw_names,
         list_transform(fields, lambda f: regexp_replace(lower({_strip('f')}), '[ .]', '_', 'g')) AS column_names
  FROM fielded WHERE line_no = 0 AND ends_with(file_path, '.csv')),
roles AS (
  SELECT * FROM (VALUES
    {_ROLES_VALUES}
  ) t(role, cands)),
binding AS (
  SELECT h.file_path, r.role,
         coalesce(
           list_filter(r.cands, lambda c: list_contains(h.column_names, c))[1],
           list_filter(h.column_names, lambda n: contains(n,
             list_filter(r.cands, lambda c: len(list_filter(h.column_names, lambda m: contains(m, c))) > 0)[1]))[1]
         ) AS bound_column,
         h.column_names
  FROM headers h CROSS JOIN roles r),
positions AS (
  SELECT file_path, role, bound_column, CAST(list_position(column_names, bound_column) AS INTEGER) AS bound_position
  FROM binding),
attrs0 AS (
  SELECT file_path,
         list_filter(string_split_regex(lower(file_path), '[/\\]'),
                     lambda s: s IN ('ligue_1', 'cup', 'super_cup', 'supercup'))[-1] AS competition,
         regexp_extract(file_path, '([^/\\]*)$', 1) AS fname
  FROM (SELECT DISTINCT file_path FROM feed_lines WHERE ends_with(file_path, '.csv'))),
attrs AS (
  SELECT file_path, competition,
         CASE WHEN regexp_matches(fname, '[0-9]{{4}}[-_][0-9]{{2,4}}')
              THEN regexp_extract(fname, '([0-9]{{4}})[-_]([0-9]{{2,4}})', 1) || '-' ||
                   CASE WHEN length(regexp_extract(fname, '([0-9]{{4}})[-_]([0-9]{{2,4}})', 2)) = 4
                        THEN right(regexp_extract(fname, '([0-9]{{4}})[-_]([0-9]{{2,4}})', 2), 2)
                        ELSE regexp_extract(fname, '([0-9]{{4}})[-_]([0-9]{{2,4}})', 2) END
              WHEN regexp_matches(fname, '[0-9]{{4}}\.csv$')
              THEN CASE WHEN competition IN ('cup', 'super_cup')
                        THEN regexp_extract(fname, '([0-9]{{4}})\.csv$', 1) || '-' ||
                             lpad(CAST((CAST(regexp_extract(fname, '([0-9]{{4}})\.csv$', 1) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0')
                        ELSE regexp_extract(fname, '([0-9]{{4}})\.csv$', 1) END
         END AS season
  FROM attrs0)"""

_POSITION_COLUMNS = ",\n         ".join(
    f"max(bound_position) FILTER (WHERE role = '{role}') AS p_{role}" for role, _ in ROLE_CANDIDATES
)


def _field(role: str) -> str:
    return _missing(f"fl.fields[p.p_{role}]")


def _score(role: str) -> str:
    v = _strip(_field(role))
    return (
        rf"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
        rf"THEN TRY_CAST(trunc(TRY_CAST({v} AS DECIMAL(38,10))) AS INTEGER) END"
    )


def _name(role: str) -> str:
    return f"NULLIF({_strip(_field(role))}, '')"


STAGED_BASE_SQL = FEED_BASE_SQL + rf""",
plan AS (
  SELECT f.file_path, f.utf8,
         {_POSITION_COLUMNS}
  FROM files f LEFT JOIN positions p USING (file_path)
  WHERE ends_with(f.file_path, '.csv') AND f.data_lines > 0
  GROUP BY f.file_path, f.utf8),
staged AS (
  SELECT fl.file_path AS source_file, CAST(fl.line_no AS INTEGER) AS line_no,
         CASE WHEN p.p_id_match IS NULL THEN fl.file_path || ':' || CAST(fl.line_no - 1 AS VARCHAR)
              ELSE {_field('id_match')} END AS id_match,
         {_field('stage')} AS stage,
         {_field('status')} AS status,
         {_field('date_raw')} AS date_raw,
         CAST(coalesce(try_strptime({_field('date_raw')}, '%d.%m.%Y %H:%M'),
                       try_strptime({_field('date_raw')}, '%Y-%m-%d %H:%M')) AS TIMESTAMP) AS date_parsed,
         {_name('home_team_name')} AS home_team_name,
         {_name('away_team_name')} AS away_team_name,
         {_score('result_home')} AS result_home,
         {_score('result_away')} AS result_away,
         {_field('regulation_time')} AS regulation_time,
         {_field('penalties')} AS penalties,
         {_field('venue')} AS venue,
         {_field('capacity')} AS capacity,
         a.competition, a.season
  FROM fielded fl JOIN plan p USING (file_path) JOIN attrs a USING (file_path)
  WHERE fl.line_no >= 1 AND length(fl.text) > 0)"""

FEED_FILE_INVENTORY_SQL = "WITH " + FEED_BASE_SQL + """
SELECT f.file_path, ends_with(f.file_path, '.csv') AS is_match_file,
       CASE WHEN f.utf8 THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
       CAST(len(h.fields) AS INTEGER) AS header_columns,
       CAST(f.data_lines AS BIGINT) AS data_lines,
       CASE WHEN ends_with(f.file_path, '.csv') AND f.data_lines > 0 THEN 'ok'
            WHEN ends_with(f.file_path, '.csv') THEN 'empty' ELSE 'skipped' END AS status
FROM files f LEFT JOIN (SELECT file_path, fields FROM fielded WHERE line_no = 0) h USING (file_path)
"""

FEED_HEADER_COLUMNS_SQL = "WITH " + FEED_BASE_SQL + rf"""
SELECT file_path, CAST(position AS INTEGER) AS position, raw_name,
       regexp_replace(lower({_strip('raw_name')}), '[ .]', '_', 'g') AS column_name
FROM (SELECT file_path, generate_subscripts(raw_names, 1) AS position, unnest(raw_names) AS raw_name FROM headers)
"""

FEED_COLUMN_BINDING_SQL = "WITH " + FEED_BASE_SQL + """
SELECT file_path, role, bound_column, bound_position FROM positions
"""

FEED_PATH_ATTRIBUTES_SQL = "WITH " + FEED_BASE_SQL + """
SELECT file_path, competition, season FROM attrs
"""

FEED_LAYOUTS_SQL = "WITH " + FEED_BASE_SQL + """
SELECT column_names AS columns, CAST(len(column_names) AS INTEGER) AS width, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(data_lines) AS BIGINT) AS data_lines, CAST(count(*) FILTER (WHERE NOT utf8) AS BIGINT) AS latin1_files
FROM headers GROUP BY column_names
"""

FEED_STAGED_MATCHES_SQL = "WITH " + STAGED_BASE_SQL + """
SELECT * FROM staged
"""

DUPLICATE_MATCH_IDS_SQL = "WITH " + STAGED_BASE_SQL + """
SELECT id_match, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       count(DISTINCT (stage, status, date_raw, date_parsed, home_team_name, away_team_name, result_home, result_away,
                       regulation_time, penalties, venue, capacity, competition, season)) = 1 AS identical
FROM staged WHERE id_match IS NOT NULL GROUP BY id_match HAVING count(*) >= 2
"""

MATCH_LATEST_ROWS_SQL = "WITH " + STAGED_BASE_SQL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id_match ORDER BY source_file DESC, line_no DESC) AS rn
  FROM staged WHERE id_match IS NOT NULL) WHERE rn = 1
"""
