"""Packing documents into token sequences, each of which has the corpus' mixture of sources.

1. Texts become token ids, stored once. Each source's documents form a queue; a
   document's place in it follows from the token counts of the partitions before.
2. Deficit round-robin has one round for each sequence. In a round a queue's
   credit grows by the source's share of a sequence, and the queue sends that many
   tokens; documents are cut where the credit ends, and fractions are carried on.
   A source that earns less than ``LEAST_TURN`` tokens in a round saves up for
   some rounds. So the round of every token follows from its place in the queue,
   and no task needs to see a whole queue.
3. Rounds are joined without a gap, many at the same time, and cut into sequences;
   only the corpus' last sequence can be short.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pitchside.sources.storage import materialize, run_folder

SEQUENCE_TOKENS = 2048
SLOT_TOKENS = 1 << 22  # rounds that one task joins
LEAST_TURN = 16  # tokens
REMEMBERED = 800_000  # words whose ids a worker keeps at most
_PIECE = {"start": "long", "length": "long", "ids": "binary", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}


# Texts of these characters are normalised by lower-casing alone, and split by the tokenizer's own pattern.
_PLAIN = re.compile("[\t-\r -~\xa1-\xff]*")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: its own if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {b: 256 + k for k, b in enumerate(sorted(set(range(256)).difference(prints)))}


class WordTokenizer:
    """Encodes texts with a lower-casing byte-level tokenizer that drops white space.

    The library's model is asked once for each word and remembered; texts with
    characters beyond Latin-1 go through the library whole.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.code = "H" if self.kind.itemsize == 2 else "I"
        self.end = self.kind.type(end_id).tobytes()
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        letters = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(self.letters)
        tokens = self.model.tokenize(letters)
        return array(self.code, [t.id for t in tokens]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids with the end id after them, as little-endian numbers of ``kind``."""
        text = text or ""
        if not _PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes() + self.end
        known, words = self.known, _WORDS(text.lower())
        if len(known) > REMEMBERED:
            for word in list(islice(known, REMEMBERED // 2)):  # the oldest
                del known[word]
        for word in set(words).difference(known):
            known[word] = self._ids(word)
        return b"".join([known[w] for w in words]) + self.end


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str, end_id: int) -> WordTokenizer:
    key = f"{end_id} {hash(definition)}"
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition, end_id)
    return _tokenizers[key]


@dataclass
class Rounds:
    """Deficit round-robin over a corpus of ``total`` tokens, with ``size`` tokens sent in each round."""

    total: int
    size: int

    def turns(self, first: np.ndarray, length: np.ndarray, queue: np.ndarray, queue_total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The pieces in which documents are sent: document, start in it, length and round.

        ``first`` is a document's place in its queue, ``queue`` the queue's number
        (not negative) and ``queue_total`` the tokens in it. Queues that save up
        send in different rounds; what is left at the end goes into the first ones.
        """
        rounds = -(-self.total // self.size)
        earned = queue_total * (self.size / self.total)
        period = np.clip(np.ceil(LEAST_TURN / earned), 1, rounds).astype(np.int64)
        step = earned * period
        bound = lambda turn, step: np.floor(turn * step + 1e-6).astype(np.int64)

        def turn_of(token: np.ndarray) -> np.ndarray:
            turn = np.floor(token / step).astype(np.int64)
            turn += bound(turn + 1, step) <= token
            return turn - (bound(turn, step) > token)

        opening = turn_of(first)
        parts = turn_of(first + length - 1) - opening + 1
        document = np.repeat(np.arange(len(first)), parts)
        turn = opening[document] + np.arange(len(document)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.maximum(first[document], bound(turn, step[document]))
        end = np.minimum((first + length)[document], bound(turn + 1, step[document]))
        sent_in = (turn * period[document] + (queue % period)[document]) % rounds
        return document, begin - first[document], end - begin, sent_in


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]


def _slot_tokens(rounds: Rounds, slot_rounds: int):
    """Tokens sent in each slot of rounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, length, sent_in = rounds.turns(*_columns(batch, "first", "n_tokens", "queue", "queue_total"))
            slots, at = np.unique(sent_in // slot_rounds, return_inverse=True)
            yield pa.record_batch([slots, np.bincount(at, length, len(slots)).astype(np.int64)], ["slot", "tokens"])

    return run


def _send(rounds: Rounds, slot_rounds: int, width: int):
    """The pieces of documents, with the slot and round in which they are sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, queue = _columns(batch, "first", "queue")
            document, start, length, sent_in = rounds.turns(first, *_columns(batch, "n_tokens", "queue", "queue_total"))
            ids = batch["ids"].to_pylist()
            cut = [ids[d][a:b] for d, a, b in zip(document.tolist(), (start * width).tolist(), ((start + length) * width).tolist())]
            names, tokens = (batch[c].take(pa.array(document)) for c in ("doc_id", "n_tokens"))
            columns = [names, tokens, start, pa.array(cut, pa.binary()), sent_in // slot_rounds, sent_in, queue[document], first[document] + start]
            yield pa.record_batch(columns, ["doc_id", "doc_tokens", "start", "ids", "slot", "round", "queue", "place"])

    return run


def _join_rounds(size: int, width: int):
    """One slot's pieces in the order of their rounds, cut at the borders of sequences."""

    def run(pieces: pa.Table, slot: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("round", "ascending"), ("queue", "ascending"), ("place", "ascending")])
        ids = pieces["ids"].to_pylist()
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // width
        end = slot["before"][0].as_py() + np.cumsum(length)
        begin = end - length
        cuts = (end - 1) // size - begin // size + 1
        piece = np.repeat(np.arange(len(ids)), cuts)
        part = np.arange(len(piece)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        a = np.maximum(begin[piece], (begin[piece] // size + part) * size)
        b = np.minimum(end[piece], (begin[piece] // size + part + 1) * size)
        inside, kind = a - begin[piece], np.dtype(f"<u{width}")
        cut = [np.frombuffer(ids[p], kind, n, f * width).astype("<u4").tobytes() for p, f, n in zip(piece.tolist(), inside.tolist(), (b - a).tolist())]
        names, tokens = (pieces[c].combine_chunks().take(pa.array(piece)) for c in ("doc_id", "doc_tokens"))
        first = pieces["start"].to_numpy()[piece] + inside
        return pa.table([names, first, b - a, pa.array(cut, pa.binary()), tokens, a // size, a % size], ["doc_id", *_PIECE])

    return run


def _encode(definition, end_id: int, width: int):
    """Documents with their ids and the tokens that their source has before them in the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sent = _tokenizer(definition.value, end_id), defaultdict(int)
        for batch in batches:
            ids = [tokenizer.encode(t.as_py()) for t in batch["text"]]
            lengths, before = [len(i) // width for i in ids], []
            for source, length in zip(batch["source"].to_pylist(), lengths):
                before.append(sent[source])
                sent[source] += length
            columns = [batch["doc_id"], batch["source"], batch["part"], pa.array(lengths, pa.int64()), pa.array(before, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "source", "part", "n_tokens", "before", "ids"])

    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of ``documents`` and their places in sequences of ``sequence_tokens`` tokens.

    Every document (``doc_id``, ``text``, ``source``) is encoded and followed by
    ``end_id``; each of its tokens lies in exactly one piece. Every sequence has
    the sources in proportion to their tokens in the corpus, to within a few tokens
    for each source (``LEAST_TURN`` for rare ones). Returns ``doc_id``, ``start``
    (the document's tokens before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.

    Null and empty texts are the end id alone. A null source is a source of its
    own. Repeated rows are packed once each. An empty table gives an empty result.
    ``tokenizer_path`` is a ``tokenizers`` file that the driver can read, for a
    lower-casing byte-level BPE that drops white space.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "packing")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    width = WordTokenizer(definition, end_id).kind.itemsize

    def schema(columns: dict[str, str]) -> T.StructType:
        out = T.StructType().add("doc_id", documents.schema["doc_id"].dataType)
        for column, kind in columns.items():
            out = out.add(column, kind)
        return out

    part = F.shiftright(F.monotonically_increasing_id(), 33).alias("part")
    rows = documents.select("doc_id", F.col("source").cast("string").alias("source"), part, "text")
    encoded = {"source": "string", "part": "long", "n_tokens": "long", "before": "long", "ids": "binary"}
    rows = materialize(rows.mapInArrow(_encode(spark.sparkContext.broadcast(definition), end_id, width), schema(encoded)), f"{folder}/ids")

    own = Window.partitionBy("source")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = rows.groupBy("source", "part").agg(F.sum("n_tokens").alias("tokens")).select(
        F.col("source").alias("of_source"),
        F.col("part").alias("of_part"),
        F.sum("tokens").over(own).alias("queue_total"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_first"),
        F.shiftrightunsigned(F.xxhash64("source"), 1).alias("queue"),
    )
    queues = materialize(queues, f"{folder}/queues")  # its size is known then, so that a small one is broadcast
    rows = rows.join(queues, (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source")))
    rows = rows.withColumn("first", F.col("part_first") + F.col("before"))

    rounds = Rounds(max(1, rows.agg(F.sum("n_tokens")).first()[0] or 0), sequence_tokens)
    slot_rounds = max(1, SLOT_TOKENS // sequence_tokens)
    place = ("first", "n_tokens", "queue", "queue_total")
    slots = rows.select(*place).mapInArrow(_slot_tokens(rounds, slot_rounds), "slot long, tokens long").groupBy("slot").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    slots = slots.select("slot", F.coalesce(before, F.lit(0)).alias("before"))

    sent = {"doc_tokens": "long", "start": "long", "ids": "binary", "slot": "long", "round": "long", "queue": "long", "place": "long"}
    pieces = rows.select("doc_id", *place, "ids").mapInArrow(_send(rounds, slot_rounds, width), schema(sent))
    return pieces.groupBy("slot").cogroup(slots.groupBy("slot")).applyInArrow(_join_rounds(sequence_tokens, width), schema(_PIECE))
