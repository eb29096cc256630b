"""The warehouse build, the folder audit, typed loading and publishing.

The build writes dimensions before facts, reads the stored match fact back for
the team-season table, and replaces each table whole, so a rerun (also after a
stop part-way) leaves the same tables. Each table is stored as Parquet (the
match fact partitioned by season) and exported as headed CSV named as the
column contracts expect.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.plans import honours, quality, standings
from pitchside.plans.contracts import COLUMN_CONTRACTS, TABLE_TYPES, WAREHOUSE_TABLES
from pitchside.plans.model import Warehouse
from pitchside.sources import feed, storage, tables

# Export order of each table's CSV: facts in source order, the rest by key.
EXPORT_ORDER: dict[str, tuple[str, ...]] = {
    "team_dimension_extended": ("id_team", "seed_line"),
    "competition_dimension": ("id_competition",),
    "season_dimension_seeded": ("season_id",),
    "stadium_dimension": ("id_stadium",),
    "date_dimension": ("id_date",),
    "match_fact": ("source_file", "line_no"),
    "team_season_table": ("season_id", "id_team"),
    "career_scorer_table": ("id_topscorer",),
    "season_scorer_table": ("id_topscorer_season",),
    "champions_copy": ("competition", "row_no"),
}

_ROWS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def parquet_path(out_dir: str, table: str) -> str:
    return f"{out_dir}/parquet/{table}"


def csv_path(out_dir: str, table: str) -> str:
    return f"{out_dir}/{WAREHOUSE_TABLES[table]['file']}.csv"


def _read(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A stored table with its declared types, also if it has no rows or one partition without a value."""
    return spark.read.schema(TABLE_TYPES[table]).parquet(parquet_path(out_dir, table))


def _store(spark: SparkSession, out_dir: str, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    path = parquet_path(out_dir, table)
    storage.write_parquet(df, path, partition_by=partition_by, sort_within=partition_by)
    stored = _read(spark, out_dir, table).select(*df.columns)
    storage.write_csv(stored.orderBy(*EXPORT_ORDER[table]), csv_path(out_dir, table))
    return stored


def build_warehouse(spark: SparkSession, folder: str, out_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build every warehouse table from the inputs in ``folder`` into ``out_dir``.

    Returns one row per written table with its row count. Files that ingestion
    skipped (not match files, or without data lines) are reported under
    ``reports/skipped_files``. Scorer and honours lists are optional. Shared
    intermediate frames go to ``work_dir`` when given (a new folder forces a
    build from the raw inputs), else to the folder keyed by the inputs.
    """
    wh = Warehouse(spark, folder, work_dir)
    inventory = feed.file_inventory(wh.feed_lines)
    storage.write_parquet(inventory.where(F.col("status") != "ok"), f"{out_dir}/reports/skipped_files")

    written: dict[str, DataFrame] = {}
    for name, df in (
        ("team_dimension_extended", wh.team_extended),
        ("competition_dimension", wh.competitions),
        ("season_dimension_seeded", wh.season_seeded),
        ("stadium_dimension", wh.stadiums),
        ("date_dimension", wh.dates),
    ):
        written[name] = _store(spark, out_dir, name, df)

    fact = _store(spark, out_dir, "match_fact", wh.build_fact(), partition_by=("season_id",))
    written["match_fact"] = fact
    written["team_season_table"] = _store(spark, out_dir, "team_season_table", standings.team_season_table(fact))

    if wh.has_table(tables.CAREER_SCORERS):
        written["career_scorer_table"] = _store(spark, out_dir, "career_scorer_table", wh.career_scorers)
    if wh.has_table(tables.SEASON_SCORERS):
        written["season_scorer_table"] = _store(spark, out_dir, "season_scorer_table", wh.season_scorers)
    if wh.has_table(tables.HONOURS):
        try:
            written["champions_copy"] = _store(
                spark, out_dir, "champions_copy", honours.champions_copy(wh.table(tables.HONOURS))
            )
        except Exception as err:  # the copy is best effort and never fails the build
            storage.write_parquet(
                spark.createDataFrame([(str(err),)], "error string"), f"{out_dir}/reports/champions_copy_error"
            )

    counts = [(name, stored.count()) for name, stored in written.items()]
    return spark.createDataFrame(counts, _ROWS_SCHEMA)


def warehouse_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The stored Parquet tables of a built warehouse."""
    present = {name for name, is_dir in storage.list_entries(spark, f"{out_dir}/parquet") if is_dir}
    return {t: _read(spark, out_dir, t) for t in WAREHOUSE_TABLES if t in present}


_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
        T.StructField("passed", T.BooleanType()),
    ]
)


def audit_folder(
    spark: SparkSession, out_dir: str, registry: Mapping[str, Mapping] = COLUMN_CONTRACTS
) -> DataFrame:
    """Check the header of every CSV dataset directly in ``out_dir`` against its contract."""
    rows = []
    for name, _ in sorted(storage.list_entries(spark, out_dir)):
        if not name.lower().endswith(".csv"):
            continue
        table = quality.table_for_file(name, registry)
        if table is None:
            rows.append([name, None, ["unmapped"]])
            continue
        try:
            columns = storage.read_csv(spark, f"{out_dir}/{name}").columns
        except Exception:
            rows.append([name, table, ["unreadable"]])
            continue
        _, _, missing, _ = quality.check_columns(columns, registry[table])
        rows.append([name, table, missing])
    passed = all(not r[2] for r in rows)
    return spark.createDataFrame([(f, t, not e, e, passed) for f, t, e in rows], _AUDIT_SCHEMA)



_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("type_errors", T.LongType()),
        T.StructField("key_violations", T.LongType()),
        T.StructField("reference_violations", T.LongType()),
        T.StructField("null_violations", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


def typed_load(spark: SparkSession, out_dir: str, target_dir: str) -> DataFrame:
    """Load exported CSV tables into their declared types by column name.

    The load is all-or-nothing: typed tables are written to ``target_dir`` only
    when no table has a type error or breaks a declared key, reference or
    not-null rule. Returns one report row per table.
    """
    typed: dict[str, DataFrame] = {}
    type_errors: dict[str, int] = {}
    present = {n for n, _ in storage.list_entries(spark, out_dir)}
    for table, ddl in TABLE_TYPES.items():
        file = f"{WAREHOUSE_TABLES[table]['file']}.csv"
        if file not in present:
            continue
        raw = storage.read_csv(spark, f"{out_dir}/{file}")
        fields = spark.createDataFrame([], ddl).schema.fields
        cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields]
        bad = F.count_if(
            F.exists(
                F.array(*[F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull() for f in fields]),
                lambda x: x,
            )
        )
        type_errors[table] = raw.agg(bad.alias("n")).first()["n"]
        typed[table] = raw.select(*cols)

    def per_table(df: DataFrame | None, value: str) -> dict[str, int]:
        if df is None:
            return {}
        return {r["table_name"]: r["n"] for r in df.groupBy("table_name").agg(F.sum(value).alias("n")).collect()}

    keys = per_table(quality.primary_key_audit(typed), "occurrences")
    refs = per_table(quality.foreign_key_audit(typed), "orphan_rows")
    rules = quality.column_rule_audit(typed)
    nulls = per_table(rules.where(F.col("rule") == "not_null") if rules is not None else None, "violations")
    report = []
    for table, df in typed.items():
        n = df.count()
        problems = (type_errors.get(table, 0), keys.get(table, 0), refs.get(table, 0), nulls.get(table, 0))
        report.append((table, n, *[int(p or 0) for p in problems]))
    accepted = all(sum(r[2:]) == 0 for r in report)
    if accepted:
        for table, df in typed.items():
            storage.write_parquet(df, f"{target_dir}/{table}")
    return spark.createDataFrame([(*r, accepted) for r in report], _LOAD_SCHEMA)


def publish(tables_in_order: Mapping[str, DataFrame], url: str, properties: Mapping[str, str]) -> None:
    """Write warehouse tables to a relational database over JDBC, in the given order
    (dimensions before facts), replacing each table."""
    for name, df in tables_in_order.items():
        df.write.jdbc(url=url, table=name, mode="overwrite", properties=dict(properties))
