"""The raw match feed: decoding, CSV fields, header layouts, column binding, staging.

The feed is a table of raw lines (file_path, line_no, line bytes). Files drift:
each has its own header, a few are Latin-1, some end lines with a carriage
return. Everything here is expression work on lines plus one aggregate per file;
the per-file facts (encoding, header, column positions, competition, season)
are joined back to the data lines, broadcast only when their size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.parse import (
    competition_from_path,
    file_name,
    kickoff,
    missing_to_null,
    season_from_file_name,
    truncated_int,
)
from pitchside.functions.text import clean_name, header_name, strip_ws

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# The twelve staged roles with their column-name candidates, in priority order.
ROLE_CANDIDATES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("id_match", ("matchid", "id_match", "id", "match_id")),
    ("stage", ("stage", "round", "phase")),
    ("status", ("status", "state")),
    ("date_raw", ("date", "match_date", "kickoff")),
    ("home_team_name", ("home_name", "home", "home_team")),
    ("away_team_name", ("away_name", "away", "away_team")),
    ("result_home", ("result_home", "home_score")),
    ("result_away", ("result_away", "away_score")),
    ("regulation_time", ("result_regulationtime", "result_regulation_time", "regulation_time", "result_regulation")),
    ("penalties", ("result_penalties", "penalties")),
    ("venue", ("information_venue", "venue", "stadium", "stadium_name")),
    ("capacity", ("information_capacity", "capacity", "stadium_capacity")),
)
ROLES: tuple[str, ...] = tuple(r for r, _ in ROLE_CANDIDATES)

STAGED_COLUMNS: tuple[str, ...] = (
    "source_file", "line_no", "id_match", "stage", "status", "date_raw", "date_parsed",
    "home_team_name", "away_team_name", "result_home", "result_away", "regulation_time",
    "penalties", "venue", "capacity", "competition", "season",
)

_QUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def is_match_file(path: Column) -> Column:
    """Match files are the paths ending in '.csv' (case matters)."""
    return path.endswith(".csv")


def decode_line(line: Column, utf8: Column) -> Column:
    """Line bytes as text in the file's encoding, without a final carriage return."""
    text = F.when(utf8, line.cast("string")).otherwise(F.decode(line, LATIN1))
    return F.regexp_replace(text, r"\r\z", "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(text: Column) -> Column:
    """Fields of one CSV line (comma separator, double-quote quoting).

    Lines without quotes, nearly all of them, take a plain split; the rest split
    at commas outside quotes and then lose their quotes.
    """
    quoted = F.transform(F.split(text, _QUOTED_COMMA, -1), _unquote)
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ",", -1))


def file_facts(feed_lines: DataFrame) -> DataFrame:
    """One row per file: encoding flag, header bytes and data line count.

    Validity and counts are a hash aggregate combined map-side (safe when one file
    is huge); the header is the file's line 0, fetched by a filter and joined on.
    """
    agg = feed_lines.groupBy("file_path").agg(
        F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("utf8"),
        F.count_if(F.col("line_no") >= 1).alias("data_lines"),
    )
    headers = feed_lines.where(F.col("line_no") == 0).select(
        "file_path", F.col("line").alias("header_bytes"), F.lit(True).alias("has_header")
    )
    return agg.join(headers, "file_path", "left").select(
        "file_path", "utf8", "header_bytes", F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
        "data_lines",
    )


def file_inventory(feed_lines: DataFrame) -> DataFrame:
    """Every source file: match file or not, encoding, header width, data lines, status."""
    facts = file_facts(feed_lines)
    header = decode_line(F.col("header_bytes"), F.col("utf8"))
    match = is_match_file(F.col("file_path"))
    return facts.select(
        "file_path",
        match.alias("is_match_file"),
        F.when(F.col("utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        F.when(F.col("has_header"), F.size(csv_fields(header))).cast("int").alias("header_columns"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.when(match & (F.col("data_lines") > 0), F.lit("ok"))
        .when(match, F.lit("empty"))
        .otherwise(F.lit("skipped"))
        .alias("status"),
    )


def match_file_headers(feed_lines: DataFrame) -> DataFrame:
    """Per match file with a header: encoding flag and the raw and normalised header fields."""
    facts = file_facts(feed_lines).where(is_match_file(F.col("file_path")) & F.col("has_header"))
    fields = csv_fields(decode_line(F.col("header_bytes"), F.col("utf8")))
    return facts.select(
        "file_path", "utf8", "data_lines",
        fields.alias("raw_names"),
        F.transform(fields, header_name).alias("column_names"),
    )


def header_columns(feed_lines: DataFrame) -> DataFrame:
    """One row per header field of each match file, with its normalised name."""
    headers = match_file_headers(feed_lines)
    return headers.select(
        "file_path", F.posexplode("raw_names").alias("pos", "raw_name")
    ).select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        header_name(F.col("raw_name")).alias("column_name"),
    )


def _role_table() -> Column:
    """The role candidates as an array of (role, candidates) structs."""
    return F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.array(*[F.lit(c) for c in cands]).alias("cands"))
            for role, cands in ROLE_CANDIDATES
        ]
    )


def _bind(names: Column, cands: Column) -> Column:
    """First candidate equal to a name; else the leftmost name containing the first
    candidate that is a substring of any name; else null."""
    exact = F.try_element_at(F.filter(cands, lambda c: F.array_contains(names, c)), F.lit(1))
    sub = F.try_element_at(F.filter(cands, lambda c: F.exists(names, lambda n: F.instr(n, c) > 0)), F.lit(1))
    leftmost = F.try_element_at(F.filter(names, lambda n: F.instr(n, sub) > 0), F.lit(1))
    return F.coalesce(exact, leftmost)


def _bound_position(names: Column, bound: Column) -> Column:
    return F.when(bound.isNotNull(), F.array_position(names, bound)).cast("int")


def _role_bindings(headers: DataFrame) -> DataFrame:
    """One row per file and role with the bound column and its lowest position."""
    per_role = headers.select("file_path", "column_names", F.explode(_role_table()).alias("r"))
    bound = _bind(F.col("column_names"), F.col("r.cands"))
    return per_role.select(
        "file_path",
        F.col("r.role").alias("role"),
        bound.alias("bound_column"),
        _bound_position(F.col("column_names"), bound).alias("bound_position"),
    )


def role_positions(names: Column) -> Column:
    """Map role -> 1-based field position for a file's normalised header names."""
    return F.map_from_entries(
        F.transform(
            _role_table(),
            lambda r: F.struct(r["role"], _bound_position(names, _bind(names, r["cands"]))),
        )
    )


def column_binding(feed_lines: DataFrame) -> DataFrame:
    """One row per match file and role: the bound column and its lowest position."""
    return _role_bindings(match_file_headers(feed_lines))


def path_attributes(paths: DataFrame) -> DataFrame:
    """Competition and season of each file, from its folder and file name."""
    comp = competition_from_path(F.col("file_path"))
    return paths.select(
        "file_path",
        comp.alias("competition"),
        season_from_file_name(file_name(F.col("file_path")), comp).alias("season"),
    )


def feed_path_attributes(feed_lines: DataFrame) -> DataFrame:
    """One row per match file with its competition and season."""
    paths = feed_lines.where(is_match_file(F.col("file_path"))).select("file_path").distinct()
    return path_attributes(paths)


def staging_plan(feed_lines: DataFrame) -> DataFrame:
    """Per match file with data lines: encoding flag, role positions, competition, season.

    Role positions come as a role -> position map; a file without a header line
    binds no role.
    """
    facts = file_facts(feed_lines).where(is_match_file(F.col("file_path")) & (F.col("data_lines") > 0))
    names = F.when(
        F.col("has_header"),
        F.transform(csv_fields(decode_line(F.col("header_bytes"), F.col("utf8"))), header_name),
    ).otherwise(F.array().cast("array<string>"))
    comp = competition_from_path(F.col("file_path"))
    return facts.select("file_path", "utf8", names.alias("column_names")).select(
        "file_path",
        "utf8",
        role_positions(F.col("column_names")).alias("pos"),
        comp.alias("competition"),
        season_from_file_name(file_name(F.col("file_path")), comp).alias("season"),
    )


def staged_matches(
    feed_lines: DataFrame,
    missing_tokens: Sequence[str] | None = None,
) -> DataFrame:
    """One typed staged row per non-empty data line of each match file.

    Repeated lines all stay. Each role takes the field at its bound position;
    unbound roles and short lines give null, extra fields are ignored.
    """
    plan = staging_plan(feed_lines)
    lines = feed_lines.where((F.col("line_no") >= 1) & is_match_file(F.col("file_path")))
    text = decode_line(F.col("line"), F.col("utf8"))
    rows = (
        lines.join(plan, "file_path")
        .withColumn("_text", text)
        .where(F.length("_text") > 0)
        .withColumn("_f", csv_fields(F.col("_text")))
    )
    tokens = {} if missing_tokens is None else {"tokens": missing_tokens}

    def field(role: str) -> Column:
        return missing_to_null(F.try_element_at(F.col("_f"), F.col("pos")[role]), **tokens)

    date_raw = field("date_raw")
    return rows.select(
        F.col("file_path").alias("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        F.when(
            F.col("pos")["id_match"].isNull(),
            F.concat(F.col("file_path"), F.lit(":"), (F.col("line_no") - 1).cast("string")),
        ).otherwise(field("id_match")).alias("id_match"),
        field("stage").alias("stage"),
        field("status").alias("status"),
        date_raw.alias("date_raw"),
        kickoff(date_raw).alias("date_parsed"),
        clean_name(field("home_team_name")).alias("home_team_name"),
        clean_name(field("away_team_name")).alias("away_team_name"),
        truncated_int(field("result_home")).alias("result_home"),
        truncated_int(field("result_away")).alias("result_away"),
        field("regulation_time").alias("regulation_time"),
        field("penalties").alias("penalties"),
        field("venue").alias("venue"),
        field("capacity").alias("capacity"),
        "competition",
        "season",
    )


def _statistic_columns(names: Column) -> Column:
    """Metrics of a header with the 1-based positions of their home and away columns (0: no such column)."""
    pattern = r"(?s)^statistics_(.+)_(home|away)$"
    metrics = F.array_distinct(F.transform(F.filter(names, lambda n: n.rlike(pattern)), lambda n: F.regexp_extract(n, pattern, 1)))
    position = lambda metric, side: F.array_position(names, F.concat(F.lit("statistics_"), metric, F.lit(f"_{side}"))).cast("int")
    return F.transform(metrics, lambda m: F.struct(m.alias("metric"), position(m, "home").alias("home"), position(m, "away").alias("away")))


def match_statistics(feed_lines: DataFrame) -> DataFrame:
    """One row per data line and metric that its file's header names, with the home and away value.

    A header names a metric by a column ``statistics_<metric>_home`` or ``_away``. Values lose a final
    '%'; what is no decimal number is null, and metrics without any value on a line give no row.
    """
    headers = match_file_headers(feed_lines).select("file_path", "utf8", _statistic_columns(F.col("column_names")).alias("statistics"))
    lines = feed_lines.where((F.col("line_no") >= 1) & is_match_file(F.col("file_path")))
    fields = (
        lines.join(headers.where(F.size("statistics") > 0), "file_path")
        .withColumn("_text", decode_line(F.col("line"), F.col("utf8")))
        .where(F.length("_text") > 0)
        .withColumn("_f", csv_fields(F.col("_text")))
    )

    def value(position: Column) -> Column:
        text = F.regexp_replace(strip_ws(missing_to_null(F.get("_f", position - 1))), r"%\z", "")
        return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))

    read = F.transform("statistics", lambda s: F.struct(s["metric"].alias("metric"), value(s["home"]).alias("home_value"), value(s["away"]).alias("away_value")))
    return fields.select(F.col("file_path").alias("source_file"), F.col("line_no").cast("int").alias("line_no"), F.inline(read)).where(
        F.col("home_value").isNotNull() | F.col("away_value").isNotNull()
    )


def feed_layouts(feed_lines: DataFrame) -> DataFrame:
    """Distinct header layouts with their file, line and Latin-1 file counts."""
    headers = match_file_headers(feed_lines)
    return headers.groupBy(F.col("column_names").alias("columns")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
        F.count_if(~F.col("utf8")).alias("latin1_files"),
    ).select(
        "columns",
        F.size("columns").cast("int").alias("width"),
        F.col("files").cast("bigint"),
        "data_lines",
        F.col("latin1_files").cast("bigint"),
    )
