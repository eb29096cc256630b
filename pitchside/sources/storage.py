"""Warehouse storage: scratch folders on shared storage, table writes and listings."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


# Texts keep their outer spaces. Nulls have a mark of their own, so that an empty text is not one.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses the context's checkpoint directory or ``spark.checkpoint.dir``. Only a
    local-mode session without either gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get())
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
        configured = tempfile.mkdtemp(prefix="pitchside-checkpoints-")
    sc.setCheckpointDir(configured)
    return str(sc._jsc.sc().getCheckpointDir().get())


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one run's stored tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    sort_within: tuple[str, ...] = (),
) -> None:
    """Replace the dataset at ``path`` with ``df`` as Parquet."""
    if partition_by:  # about one well-sized file for each value; large values are split
        df = df.hint("rebalance", *partition_by)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path`` with headed CSV part files that ``read_csv`` reads back as they were."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV dataset as text columns; outer spaces and empty texts are kept apart from nulls."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage there.

    The known schema is used for reading, so an empty result keeps its columns.
    """
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Names of the entries directly inside ``folder`` with an is-directory flag."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(path)]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of every file under ``paths``: name, length and modification time.

    Stored results keyed by it are reused only while the inputs are unchanged.
    """
    digest = hashlib.sha256()
    for path in paths:
        p, fs = _fs(spark, path)
        if not fs.exists(p):
            digest.update(f"{path}|absent".encode())
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:20]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a dataset at ``path`` was written to the end (has its success marker)."""
    p, fs = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))
