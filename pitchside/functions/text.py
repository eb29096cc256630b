"""Text cleaning expressions: white space, case and accent folding, club text."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, including no-break and other separator spaces.
_WS = r"[\s\p{Z}\x{FEFF}]"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space of any kind (tabs and no-break spaces too)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def remove_ws(c: Column) -> Column:
    """Remove every white space character, inside the text as well."""
    return F.regexp_replace(c, rf"{_WS}+", "")


def clean_name(c: Column) -> Column:
    """Stripped text, with blank text turned into null."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, s)


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database by rule: every code point whose NFD form,
    with combining marks removed, is a single different character.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x110000):
        if 0xD800 <= cp < 0xE000:  # surrogates are no characters
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        base = "".join(x for x in nfd if not unicodedata.combining(x))
        if len(base) == 1 and base != ch and nfd != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def _split_hangul(c: Column) -> Column:
    """Hangul syllables as their two or three letters, by the rule that numbers syllables by letters."""
    letters = lambda first, n, at: F.substring(F.lit("".join(chr(first + i) for i in range(n))), at.cast("int"), F.lit(1))

    def split(ch: Column) -> Column:
        n = F.ascii(ch) - 0xAC00
        tail = F.when(n % 28 > 0, letters(0x11A8, 27, n % 28)).otherwise("")
        parts = F.concat(letters(0x1100, 19, F.floor(n / 588) + 1), letters(0x1161, 21, F.floor(n % 588 / 28) + 1), tail)
        return F.when(ch.between("\uac00", "\ud7a3"), parts).otherwise(ch)

    return F.when(c.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(c, ""), split), "")).otherwise(c)


def fold(c: Column) -> Column:
    """Accent- and case-insensitive form: lower-case, decompose, drop combining marks."""
    src, dst = _fold_table()
    return _split_hangul(F.regexp_replace(F.translate(F.lower(c), src, dst), r"\p{M}+", ""))


def header_name(c: Column) -> Column:
    """Normalised feed column name: stripped, lower-cased, spaces and dots as '_'."""
    return F.regexp_replace(F.lower(strip_ws(c)), r"[ .]", "_")


def primary_club(c: Column) -> Column:
    """First club of a scorer's club text such as 'A (80), B (12)'.

    Text before the first comma; then, if both parentheses are present, text
    before the first '('; stripped; blank gives null.
    """
    first = F.substring_index(c, ",", 1)
    cut = F.when(
        (F.instr(first, "(") > 0) & (F.instr(first, ")") > 0),
        F.substring_index(first, "(", 1),
    ).otherwise(first)
    return clean_name(cut)


def drop_first_word(c: Column) -> Column:
    """Text without its first white-space separated word; null with fewer than two words."""
    words = F.split(strip_ws(c), rf"{_WS}+")
    return F.when(F.size(words) >= 2, F.array_join(F.slice(words, F.lit(2), F.size(words) - 1), " "))
