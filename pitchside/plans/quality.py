"""Audits of warehouse tables against the declared contracts.

Every audit returns a DataFrame of findings. Column-contract checks work on
table metadata (a handful of rows); key, reference and column-rule audits are
aggregates and anti-joins over the tables themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.plans.contracts import (
    COLUMN_CONTRACTS,
    COLUMN_RULES,
    DECLARED_KEYS,
    DECLARED_REFERENCES,
    FILE_ALIASES,
    FILE_SUFFIXES,
)


def contract_name(name: str) -> str:
    """Column name as compared with a contract: stripped, lower-case, spaces as '_'."""
    return name.strip().lower().replace(" ", "_")


def check_columns(
    columns: Sequence[str], contract: Mapping[str, Sequence[str]] | None
) -> tuple[bool, bool, list[str], list[str]]:
    """(known, ok, missing, extra) of one table's columns against a contract."""
    if contract is None:
        return False, False, [], []
    have = {contract_name(c) for c in columns}
    required = {contract_name(c) for c in contract["required"]}
    allowed = {contract_name(c) for c in contract["all"]}
    missing = sorted(required - have)
    extra = sorted(have - allowed)
    return True, not missing, missing, extra


_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("known", T.BooleanType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("missing", T.ArrayType(T.StringType())),
        T.StructField("extra", T.ArrayType(T.StringType())),
    ]
)


def column_contract_check(
    spark: SparkSession,
    table_columns: Mapping[str, Sequence[str]],
    contract_of: Mapping[str, str | None],
    registry: Mapping[str, Mapping[str, Sequence[str]]] = COLUMN_CONTRACTS,
) -> DataFrame:
    """One row per table: whether a contract is known, ok, missing and extra columns."""
    rows = []
    for table, cols in table_columns.items():
        name = contract_of.get(table)
        rows.append((table, *check_columns(cols, registry.get(name) if name else None)))
    return spark.createDataFrame(rows, _CHECK_SCHEMA)


def table_for_file(
    file_name: str,
    registry: Mapping[str, object] = COLUMN_CONTRACTS,
    aliases: Mapping[str, Sequence[str]] = FILE_ALIASES,
    suffixes: Sequence[str] = FILE_SUFFIXES,
) -> str | None:
    """Contract table of a warehouse file: by name, then alias, then with suffixes dropped."""
    key = file_name.rsplit(".", 1)[0].lower()
    by_lower = {t.lower(): t for t in registry}
    if key in by_lower:
        return by_lower[key]
    for table, names in aliases.items():
        if table in registry and key in names:
            return table
    stripped = key
    for s in suffixes:
        stripped = stripped.replace(s, "")
    return by_lower.get(stripped)


def primary_key_audit(tables: Mapping[str, DataFrame], keys=DECLARED_KEYS) -> DataFrame | None:
    """Repeated values of every declared key; null key parts render as empty text."""
    found = None
    for table, cols in keys:
        if table not in tables:
            continue
        value = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        dup = (
            tables[table]
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                value.alias("key_value"),
                F.col("occurrences").cast("bigint"),
            )
        )
        found = dup if found is None else found.unionByName(dup)
    return found


def foreign_key_audit(tables: Mapping[str, DataFrame], refs=DECLARED_REFERENCES) -> DataFrame | None:
    """Non-null fact values with no dimension member, with their row counts."""
    found = None
    for table, col, dim, dim_col in refs:
        if table not in tables or dim not in tables:
            continue
        members = tables[dim].select(F.col(dim_col).alias("value")).where(F.col("value").isNotNull()).distinct()
        orphans = (
            tables[table]
            .where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("orphan_rows"))
            .join(members, "value", "left_anti")
            .select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col("value").cast("int"),
                F.col("orphan_rows").cast("bigint"),
            )
        )
        found = orphans if found is None else found.unionByName(orphans)
    return found


def column_rule_audit(tables: Mapping[str, DataFrame], rules=COLUMN_RULES) -> DataFrame | None:
    """Per declared rule: rows breaking not-null, text-length or decimal-precision limits.

    One aggregate per table counts every rule at once.
    """
    found = None
    by_table: dict[str, list] = {}
    for rule in rules:
        by_table.setdefault(rule[0], []).append(rule)
    for table, table_rules in by_table.items():
        if table not in tables:
            continue
        df = tables[table]
        checks = []
        for _, col, not_null, length, decimal in table_rules:
            if col not in df.columns:
                continue
            c = F.col(col)
            if not_null:
                checks.append((col, "not_null", None, F.count_if(c.isNull())))
            if length is not None:
                checks.append((col, "max_length", length, F.count_if(F.length(c.cast("string")) > length)))
            if decimal is not None:
                p, s = decimal
                checks.append(
                    (col, "decimal", p, F.count_if(c.isNotNull() & c.try_cast(f"decimal({p},{s})").isNull()))
                )
        if not checks:
            continue
        counts = df.agg(*[expr.alias(f"_{i}") for i, (_, _, _, expr) in enumerate(checks)])
        entries = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.lit(limit).cast("int").alias("rule_limit"),
                    F.col(f"_{i}").cast("bigint").alias("violations"),
                )
                for i, (col, rule, limit, _) in enumerate(checks)
            ]
        )
        rows = counts.select(F.lit(table).alias("table_name"), F.inline(entries)).withColumn(
            "ok", F.col("violations") == 0
        )
        found = rows if found is None else found.unionByName(rows)
    return found
