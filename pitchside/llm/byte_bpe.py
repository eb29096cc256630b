"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash resolves every pre-token that is itself in the vocabulary
with one probe. Only the others are merged, by a heap over linked bytes.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.vocabularies import SPLIT_PATTERN, read_ranks

REMEMBERED = 700_000  # pre-tokens whose ids a worker keeps at most


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys fill n slots, found by hash and displace."""

    def __init__(self, keys: list[bytes]):
        self.size = max(len(keys), 1)
        self.shifts = [0] * (self.size // 3 + 1)
        self.keys: list[bytes | None] = [None] * self.size
        buckets: dict[int, list[int]] = {}
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for k, h in enumerate(hashes):
            buckets.setdefault(h % len(self.shifts), []).append(k)
        free = 0
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:  # takes the next free slot, noted as a negative shift
                while self.keys[free] is not None:
                    free += 1
                slots, self.shifts[bucket] = [free], -free - 1
            else:
                shift = 0
                while True:
                    slots = [self._slot(hashes[k], shift) for k in members]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    shift += 1
                self.shifts[bucket] = shift
            for s, k in zip(slots, members):
                self.keys[s] = keys[k]

    def _slot(self, h: int, shift: int) -> int:
        return (((h + shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 32) % self.size

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 for a string that is no key."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else self._slot(h, shift)
        return slot if self.keys[slot] == key else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a pre-token: neighbours of the lowest rank merge first, the leftmost of equals."""
    n = len(piece)
    ends = list(range(1, n + 1))  # of the part that starts at each byte; 0 once it is merged away
    before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or middle >= n or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < n:
            before[end] = start
            if (r := ranks.get(piece[start : ends[end]])) is not None:
                heappush(heap, (r, start, ends[end]))
        left = before[start]
        if left >= 0 and (r := ranks.get(piece[left:end])) is not None:
            heappush(heap, (r, left, end))
    out, start = [], 0
    while start < n:
        out.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return out


class ByteBpe:
    """Encodes and decodes with a rank table that has every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.ids = [ranks.get(k, 0).to_bytes(4, "little") for k in self.whole.keys]
        self.tokens = {i: t for t, i in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        piece = word.encode()
        slot = self.whole.find(piece)
        return self.ids[slot] if slot >= 0 else np.array(merge_bytes(piece, self.ranks), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            for word in list(islice(self.known, REMEMBERED // 2)):  # the oldest
                del self.known[word]
        known, words = self.known, self.split(text)
        for word in set(words).difference(known):
            known[word] = self._ids(word)
        return b"".join([known[w] for w in words])

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


_coders: dict[str, ByteBpe] = {}


def _coder(held) -> ByteBpe:
    """This worker's coder for a broadcast rank table, built on first use."""
    name, ranks = held.value
    if name not in _coders:
        _coders.clear()
        _coders[name] = ByteBpe(ranks)
    return _coders[name]


def _broadcast_ranks(documents: DataFrame, ranks_path: str):
    ranks = read_ranks(ranks_path)
    name = xxhash.xxh3_64_hexdigest(b"".join(b"%d %b" % (i, t) for t, i in ranks.items()))
    return documents.sparkSession.sparkContext.broadcast((name, ranks))


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``row`` (a struct of the input's columns, whatever their names) and ``ids``, the token ids of ``text``.

    Ids are little-endian unsigned 32-bit numbers without special tokens; a
    special token's string in a text is ordinary text. Null and empty texts have
    no ids. ``ranks_path`` is a ``.tiktoken`` file that the driver can read.
    """
    held = _broadcast_ranks(documents, ranks_path)

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(held)
        return pa.array([coder.encode(t.as_py() or "") for t in texts], pa.binary())

    return documents.select(F.struct("*").alias("row")).withColumn("ids", encode("row.text"))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for; null ids give null."""
    held = _broadcast_ranks(encoded, ranks_path)

    @F.arrow_udf(T.BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(held)
        return pa.array([None if i is None else coder.decode(i) for i in (x.as_py() for x in ids)], pa.binary())

    return encoded.withColumn("decoded", decode("ids"))
