"""The tree of conversation beginnings: what many conversations share needs to be read only once.

A node is a sequence of first turns, and the conversations that start with it are its members. The tree
is built from its tips. At the greatest depth, conversations that end there are grouped by their whole
sequence of turns. Each group is one node; it loses its last turn and joins the conversations that end
one turn earlier, and so on up to the root. Every node's figures are sums over what met in it, so they
are complete as soon as the node is found.

Only depths at which sequences meet need a round of their own: between two such depths a node stands
for the whole row of turns above it, which is dealt out at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.sources.storage import materialize, run_folder

_ROOT = b""
_PATHS = "conv_id long, nodes array<binary>, reach array<long>"
_PIECE_IDS = 8192


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's nodes from the root down, and the code points of all turns up to each."""
    for batch in batches:
        turns = batch["turns"]
        sizes = np.nan_to_num(turns.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        parts = turns.flatten()
        roles, texts = (pc.fill_null(parts.field(name).cast(pa.large_string()), "") for name in ("role", "text"))
        lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        said = zip(roles.cast(pa.large_binary()).to_pylist(), texts.cast(pa.large_binary()).to_pylist())
        nodes, reach = [], []
        at = 0
        for size in sizes:
            node = _ROOT
            nodes.append(node)
            for _ in range(size):
                role, text = next(said)
                node = hashlib.blake2b(b"%b%d:%b%b" % (node, len(role), role, text), digest_size=16).digest()
                nodes.append(node)
            reach.append(np.concatenate([[0], np.cumsum(lengths[at : at + size])]))
            at += size
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes + 1)]), pa.int32())
        columns = [batch["conv_id"], pa.ListArray.from_arrays(offsets, pa.array(nodes, pa.binary())), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(reach or [[]]), pa.int64()))]
        yield pa.record_batch(columns, ["conv_id", "nodes", "reach"])


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, and per depth from 0 the node (``nodes``) and the code points up to it (``reach``).

    ``conversations`` has one row for each ``conv_id`` and its ``turns``, an array of structs with
    ``role`` and ``text``. Null roles and texts count as empty; null turns are no turns.
    """
    turns = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.select(F.col("conv_id").cast("long"), turns.alias("turns")).mapInArrow(_paths, _PATHS)


def _ended(paths: DataFrame) -> DataFrame:
    """Each different sequence of turns once, with the depths at which it meets others (``stops``, deepest first)."""
    whole = paths.groupBy(F.element_at("nodes", -1).alias("node")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("nodes").alias("nodes"), F.first("reach").alias("reach")
    )
    whole = materialize(whole, run_folder(paths.sparkSession, "prefix-sequences"))
    step = lambda depth: F.struct(depth.alias("depth"), F.get("nodes", depth).alias("node"), F.get("nodes", depth + 1).alias("next"))
    below = F.when(F.size("nodes") > 1, F.sequence(F.lit(1), F.size("nodes") - 1)).otherwise(F.array().cast("array<int>"))
    steps = whole.select("conv_id", F.inline(F.transform(below, step)))
    goes_on = F.max("next").isNotNull()
    forks = steps.groupBy("node").agg(((F.min("next") != F.max("next")) | (goes_on & F.bool_or(F.col("next").isNull()))).alias("fork")).where("fork")
    met = steps.join(forks, "node", "left_semi").groupBy("conv_id").agg(F.collect_list("depth").alias("met"))
    depths = F.concat(F.array(F.size("nodes") - 1, F.lit(0)), F.coalesce("met", F.array().cast("array<int>")))
    return whole.join(met, "conv_id", "left").select(
        "conv_id", "n_convs", F.lit(0).cast("long").alias("as_child"), F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_above"),
        "nodes", "reach", F.sort_array(F.array_distinct(depths), asc=False).alias("stops"),
    )


def _merge(rows: DataFrame, depth: int) -> DataFrame:
    """Nodes at ``depth`` from all that ends or meets there, ready to go on to their next stop."""
    first = lambda name: F.first(F.slice(name, 1, depth + 1)).alias(name)
    merged = rows.groupBy(F.get("nodes", F.lit(depth)).alias("node")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("as_child").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_above").alias("saved"), first("nodes"), first("reach"),
        F.first(F.filter("stops", lambda stop: stop < depth)).alias("stops"),
    )
    stop = F.coalesce(F.get("stops", F.lit(0)), F.lit(-1))
    spared = lambda upper, lower: (F.col("n_convs") - 1) * (F.get("reach", F.lit(lower)) - F.get("reach", upper))
    own = spared(F.lit(depth - 1), depth) if depth else F.lit(0)
    above = spared(F.greatest(stop, F.lit(0)), depth) if depth else F.lit(0)
    return merged.select(
        "node", F.lit(depth).alias("depth"), "conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved") + own).alias("saved"),
        F.lit(1).cast("long").alias("as_child"), (F.col("saved") + above).alias("saved_above"), "nodes", "reach", "stops", stop.alias("stop"),
    )


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each node of the tree of conversation beginnings.

    ``conversations`` is as for ``conversation_paths``. Returns ``node`` (16 bytes, empty for the root, the
    same for equal sequences in every run), ``depth``, ``conv_id`` (the smallest member),
    ``parent_conv_id`` (the parent's smallest member; null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in the subtree, which includes its top) and
    ``saved_characters``: what reading each shared turn once spares in the subtree, in code points.
    Conversations without turns are members of the root alone; no conversations give no rows.
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "prefix-tree")
    ended = _ended(conversation_paths(conversations))
    waiting = materialize(ended.withColumn("stop", F.get("stops", F.lit(0))), f"{folder}/ended")
    depths = sorted((r[0] for r in waiting.select(F.explode("stops")).distinct().collect()), reverse=True)
    columns, schema = ["conv_id", "n_convs", "as_child", "n_leaves", "saved_above", "nodes", "reach", "stops"], None
    for depth in depths:
        rows = waiting.where(F.col("stop") == depth).select(columns)
        if schema:
            rows = rows.union(spark.read.schema(schema).parquet(f"{folder}/nodes").where(F.col("stop") == depth).select(columns))
        merged = _merge(rows, depth)
        schema = schema or merged.schema
        merged.write.mode("append").partitionBy("stop").parquet(f"{folder}/nodes")
    if not schema:
        return spark.createDataFrame([], "node binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_characters long")

    found = spark.read.schema(schema).parquet(f"{folder}/nodes")
    parents = found.select(F.col("node").alias("upper"), F.col("conv_id").alias("upper_conv_id"))
    joined = found.withColumn("upper", F.when(F.col("stop") >= 0, F.get("nodes", "stop"))).join(parents, "upper", "left")
    last = F.col("depth")
    level = lambda depth: F.struct(
        F.get("nodes", depth).alias("node"), depth.alias("depth"), "conv_id",
        F.when(depth == F.col("stop") + 1, F.col("upper_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(depth == last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved") + F.when(depth == last, 0).otherwise((F.col("n_convs") - 1) * (F.get("reach", last - 1) - F.get("reach", depth - 1)))).alias("saved_characters"),
    )
    return joined.select(F.inline(F.transform(F.sequence(F.col("stop") + 1, last), level)))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one node's sorted ids as texts."""
    for batch in batches:
        keys, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
        starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
        runs = [(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
        runs = [(i, min(i + _PIECE_IDS, b)) for a, b in runs for i in range(a, b, _PIECE_IDS)]
        texts = [",".join(map(str, ids[a:b])) for a, b in runs]
        yield pa.record_batch([pa.array([keys[a] for a, _ in runs], pa.binary()), pa.array([ids[a] for a, _ in runs], pa.int64()), pa.array(texts, pa.string())], ["node", "first_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node over its pieces, which follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(conversations: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 (lower-case hex) of the ids that end there, in ascending order and joined by commas.

    Ids are sorted and joined in ranges first, so a node at which very many conversations end is shared
    out; the digest itself then reads their texts one after the other and keeps none of them.
    """
    ends = conversation_paths(conversations).select(F.element_at("nodes", -1).alias("node"), "conv_id")
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = ends.repartitionByRange(parts, "node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_pieces, "node binary, first_id long, ids string")
    return pieces.repartition(parts, "node").sortWithinPartitions("node", "first_id").mapInArrow(_digests, "node binary, ends_sha256 string")
