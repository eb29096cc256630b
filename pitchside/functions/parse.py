"""Lenient parsing of numbers, kickoff times, season labels and feed paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.functions.text import strip_ws

# Kickoff formats tried in order: day first, then ISO.
KICKOFF_FORMATS: tuple[str, ...] = ("dd.MM.yyyy HH:mm", "yyyy-MM-dd HH:mm")

# Texts read as missing in a feed field (besides the empty text).
MISSING_TOKENS: tuple[str, ...] = ("NA", "N/A", "null", "None")

# Competition folders recognised in a feed path.
COMPETITION_FOLDERS: tuple[str, ...] = ("ligue_1", "cup", "super_cup", "supercup")

# Competitions whose single-year files name the season's start year.
SPLIT_YEAR_COMPETITIONS: tuple[str, ...] = ("cup", "super_cup")

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def truncated_int(c: Column, default: Column | None = None) -> Column:
    """A decimal number truncated toward zero as int; other text gives the default (null)."""
    s = strip_ws(c)
    value = F.when(s.rlike(_DECIMAL), s.try_cast("decimal(38,10)").try_cast("int"))
    return value if default is None else F.coalesce(value, default)


def missing_to_null(c: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Null for the empty text and for the exact missing-value tokens."""
    return F.when((F.length(c) > 0) & ~c.isin(*tokens), c)


def kickoff(c: Column, formats: Sequence[str] = KICKOFF_FORMATS) -> Column:
    """First format that parses, as a time-zone-free timestamp; else null.

    The text is read as UTC and its distance from the epoch is added to a
    time-zone-free epoch, so the session's zone and its clock changes don't matter.
    """
    utc = F.coalesce(*(F.try_to_timestamp(F.concat(c, F.lit(" Z")), F.lit(f"{fmt} X")) for fmt in formats))
    since = F.make_dt_interval(secs=F.unix_micros(utc).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def competition_from_path(path: Column, folders: Sequence[str] = COMPETITION_FOLDERS) -> Column:
    """Last path segment (split at '/' and '\\') that names a competition, lower-cased."""
    segments = F.transform(F.split(path, r"[/\\]"), lambda s: F.lower(s))
    known = F.array(*[F.lit(x) for x in folders])
    hits = F.filter(segments, lambda s: F.array_contains(known, s))
    return F.try_element_at(hits, F.lit(-1))


def file_name(path: Column) -> Column:
    """Last segment of a path, splitting at '/' and '\\'."""
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def _two_digits(year: Column) -> Column:
    return F.lpad((year % 100).cast("string"), 2, "0")


def season_from_file_name(name: Column, competition: Column) -> Column:
    """Season label from a feed file name.

    The first run of four digits, '-' or '_', and two to four digits gives
    'YYYY-' plus the second part (its last two digits when it has four).
    Otherwise a name ending in a four-digit year Y before '.csv' gives Y to Y+1
    for split-year competitions and Y alone for the others. Otherwise null.
    """
    pair = r"([0-9]{4})[-_]([0-9]{2,4})"
    first = F.regexp_extract(name, pair, 1)
    second = F.regexp_extract(name, pair, 2)
    second = F.when(F.length(second) == 4, F.substring(second, 3, 2)).otherwise(second)
    tail = F.regexp_extract(name, r"([0-9]{4})\.csv$", 1)
    tail_year = tail.try_cast("int")
    from_tail = F.when(
        competition.isin(*SPLIT_YEAR_COMPETITIONS),
        F.concat(tail, F.lit("-"), _two_digits(tail_year + 1)),
    ).otherwise(tail)
    return (
        F.when(first != "", F.concat(first, F.lit("-"), second))
        .when(tail != "", from_tail)
    )


def honours_season_label(c: Column) -> Column:
    """Season text of an honours list as 'YYYY-YY'.

    En dashes become '-'; 'YYYY-YY' stays; 'YYYY-YYYY' is shortened; a bare
    year Y is the season ending in Y.
    """
    s = strip_ws(F.translate(c, "–", "-"))
    year = s.try_cast("int")
    return (
        F.when(s.rlike(r"^[0-9]{4}$"), F.concat((year - 1).cast("string"), F.lit("-"), _two_digits(year)))
        .otherwise(F.regexp_replace(s, r"^([0-9]{4})-[0-9]{2}([0-9]{2})$", "$1-$2"))
    )


def season_start_year(label: Column) -> Column:
    """First four characters of a season label when they are digits."""
    head = F.substring(label, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def season_end_year(label: Column) -> Column:
    """Start year + 1 when the label is 'YYYY-YY' or 'YYYY-YYYY' of consecutive years."""
    start = season_start_year(label)
    nxt = start + 1
    short = F.concat(start.cast("string"), F.lit("-"), _two_digits(nxt))
    long = F.concat(start.cast("string"), F.lit("-"), nxt.cast("string"))
    return F.when((label == short) | (label == long), nxt)


def era(start_year: Column, boundary: int = 1955) -> Column:
    """'Before' for seasons starting before the boundary year, 'After' from it on."""
    return F.when(start_year < boundary, F.lit("Before")).when(start_year >= boundary, F.lit("After"))


def leading_score(c: Column) -> tuple[Column, Column]:
    """The two integers of a score text starting with digits '-' digits (en dash allowed)."""
    s = F.translate(c, "–", "-")
    pat = r"^([0-9]+)-([0-9]+)"
    ok = s.rlike(pat)
    return (
        F.when(ok, F.regexp_extract(s, pat, 1).try_cast("int")),
        F.when(ok, F.regexp_extract(s, pat, 2).try_cast("int")),
    )
