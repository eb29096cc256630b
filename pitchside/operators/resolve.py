"""Tiered resolution of free-text club names to dimension members.

Each distinct name is resolved once. Equality tiers (exact, accent-folded,
alias, first-word-dropped) are equi-joins against the dimension's distinct
names; only names they leave unresolved reach the containment tier. Within a
tier the member listed first in dimension order wins; a member's id is the id
on its last row in dimension order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import drop_first_word, fold
from pitchside.operators.containment import overlapping_pairs
from pitchside.sources.storage import materialize, run_folder

EXACT = "exact"
FOLDED = "folded"
ALIAS = "alias"
PREFIX = "prefix"
CONTAINS = "contains"
NONE = "none"

# Tier order used for team names in match feeds, honours and squad lists.
MATCH_TIERS: tuple[str, ...] = (EXACT, FOLDED, CONTAINS)
# Tier order used for the club texts of scorer lists.
SCORER_TIERS: tuple[str, ...] = (EXACT, ALIAS, PREFIX, CONTAINS)

_EQUI_KEYS: dict[str, Callable[[Column], Column]] = {
    EXACT: lambda c: c,
    FOLDED: fold,
}


def dimension_members(dim: DataFrame) -> DataFrame:
    """Distinct member names with their first position and the id on their last row.

    ``dim`` has team_name, id_team and ord (a unique dimension order).
    """
    return (
        dim.where(F.col("team_name").isNotNull())
        .groupBy("team_name")
        .agg(F.min("ord").alias("first_ord"), F.max_by("id_team", "ord").alias("id_team"))
    )


def resolve_names(
    names: DataFrame,
    dim: DataFrame,
    tiers: Sequence[str] = MATCH_TIERS,
    contains_key: Callable[[Column], Column] = fold,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Resolve each ``raw_name`` of ``names`` to a member of ``dim``.

    Returns raw_name, tier, id_team, matched_name with one row per distinct
    non-null raw_name; unresolved names have tier 'none' and null id and name.
    ``aliases`` (variant, canonical) serves the alias tier; a canonical name
    counts only when it is a member of the dimension.

    The distinct names, the members and what each step finds are stored: ``names``
    is read once, and no task holds the buffers of more than one step.
    """
    rank = {t: i for i, t in enumerate(tiers)}
    unknown = [t for t in tiers if t not in (*_EQUI_KEYS, ALIAS, PREFIX, CONTAINS)]
    if unknown:
        raise ValueError(f"unknown tier {unknown[0]!r}")
    folder = run_folder(names.sparkSession, "resolve")
    raw = materialize(names.select("raw_name").where(F.col("raw_name").isNotNull()).distinct(), f"{folder}/names")
    members = materialize(dimension_members(dim), f"{folder}/members")

    # Every tier but containment is a key to look up: one join serves them all.
    name, kinds = F.col("raw_name"), [t for t in tiers if t in _EQUI_KEYS]
    keys = {t: (t, _EQUI_KEYS[t](name)) for t in kinds}
    if PREFIX in tiers:
        keys[PREFIX] = (EXACT, drop_first_word(name))
    wanted = _lookups(raw, [(rank[t], *key) for t, key in keys.items()])
    if ALIAS in tiers and aliases is not None:
        known = raw.join(aliases, raw.raw_name == aliases.variant)
        wanted = wanted.unionByName(_lookups(known, [(rank[ALIAS], EXACT, F.col("canonical"))]))
    offered = members.select("*", F.inline(F.array(*(_key(k, _EQUI_KEYS[k](F.col("team_name"))) for k in {EXACT: 0, **dict.fromkeys(kinds)}))))
    equal = materialize(_first_member(raw, wanted.join(offered, ["_kind", "_k"])), f"{folder}/equal")
    if CONTAINS not in tiers:
        return _resolved(equal, tiers)

    rest = equal.where(F.col("_b").isNull()).select("raw_name")
    names_k = rest.select(F.col("raw_name").alias("o_key"), contains_key(name).alias("o_text"))
    dim_k = members.select(F.col("team_name").alias("i_key"), contains_key(F.col("team_name")).alias("i_text"))
    pairs = materialize(overlapping_pairs(names_k, dim_k), f"{folder}/pairs").select(
        F.col("o_key").alias("raw_name"), F.col("i_key").alias("team_name"), F.lit(rank[CONTAINS]).alias("_rank")
    )
    contained = _first_member(rest, pairs.join(members, "team_name"))
    return _resolved(equal.where(F.col("_b").isNotNull()).unionByName(contained), tiers)


def _key(kind: str, key: Column) -> Column:
    return F.struct(F.lit(kind).alias("_kind"), key.alias("_k"))


def _lookups(names: DataFrame, keys: Sequence[tuple[int, str, Column]]) -> DataFrame:
    """A row for each name and key that is not null: raw_name, _rank, _kind, _k."""
    wanted = F.array(*(F.struct(F.lit(rank).alias("_rank"), F.lit(kind).alias("_kind"), key.alias("_k")) for rank, kind, key in keys))
    return names.select("raw_name", F.inline(wanted)).where(F.col("_k").isNotNull())


def _first_member(names: DataFrame, hits: DataFrame) -> DataFrame:
    """Each name with ``_b``, its hit of the lowest tier and first member, or null."""
    best = hits.groupBy("raw_name").agg(F.min(F.struct("_rank", "first_ord", "team_name", "id_team")).alias("_b"))
    return names.join(best, "raw_name", "left")


def _resolved(found: DataFrame, tiers: Sequence[str]) -> DataFrame:
    tier = F.get(F.array(*map(F.lit, tiers)), F.col("_b._rank"))
    return found.select(
        "raw_name",
        F.coalesce(tier, F.lit(NONE)).alias("tier"),
        F.col("_b.id_team").cast("int").alias("id_team"),
        F.col("_b.team_name").alias("matched_name"),
    )
