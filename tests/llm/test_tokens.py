"""Token operators against the tokenizer libraries and a plain greedy matcher."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm.byte_bpe import PerfectHash, decode_ids, encode_documents
from pitchside.llm.packing import LEAST_TURN, pack_documents
from pitchside.llm.token_counts import LongestMatch, count_tokens
from pitchside.llm.vocabularies import SPLIT_PATTERN, read_ranks


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:5] + [(None, "no id", "s1", "y")], "doc_id long, text string, source string, ids string").repartition(3)


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(3000)]
    table = PerfectHash(keys)
    assert sorted(table.find(k) for k in keys) == list(range(3000))
    assert table.find(b"other") == -1


def test_byte_bpe_equals_library(documents, vocabulary):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = decode_ids(encode_documents(documents, path), path).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.row.text or "")
        assert r.decoded.decode() == (r.row.text or "")


def greedy(text, tokens):
    longest, count = max(map(len, tokens)), 0
    for word in (text or "").encode().split():
        word, own = b" " + word, 0
        while word:
            size = next((n for n in range(min(len(word), longest), 0, -1) if word[:n] in tokens), 0)
            if not size:
                own = 1
                break
            word, own = word[size:], own + 1
        count += own
    return count


def test_longest_match_equals_greedy(documents, vocabulary):
    path = vocabulary("byte_bpe_50k.tiktoken")
    tokens = read_ranks(path)
    for r in count_tokens(documents, path).collect():
        assert r.n_tokens == greedy(r.row.text, tokens)


def test_long_words_among_short_ones(vocabulary):
    tokens = read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    automaton, rng = LongestMatch(list(tokens)), np.random.default_rng(4)
    words = [bytes(rng.integers(97, 123, size).astype(np.uint8)) for size in [3] * 40 + [900, 5000, 1_000_000]]
    ends = np.cumsum([len(w) for w in words])
    counts = automaton.count(np.frombuffer(b"".join(words), np.uint8), np.concatenate(([0], ends[:-1])), ends)
    assert counts.tolist()[:-1] == [greedy(w.decode(), tokens) for w in words[:-1]]
    assert 300_000 < counts[-1] < 1_000_000


def test_uncovered_word_is_one_token():
    tokens = [b" ", b"a", b" ab", b"abc", b"b", b"bcd"]
    automaton = LongestMatch(tokens)
    for word in (b"a", b"ab", b"abc", b"abcd", b"abab", b"abcab", b"z", b"abz", b"aabcd"):
        data = np.frombuffer(word, np.uint8)
        assert automaton.count(data, np.array([0]), np.array([len(word)]))[0] == greedy(word.decode(), set(tokens)), word


@pytest.mark.parametrize("size", [8, 2048])
def test_packing(documents, vocabulary, size):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    pieces = pack_documents(documents, path, sequence_tokens=size).collect()
    spans = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(o + n <= size for _, o, n in spans)
    places = [s * size + o for s, o, _ in spans]
    assert places == [0, *np.cumsum([n for _, _, n in spans])[:-1]]  # no gap: only the last sequence can be short
    want = sorted([*library.encode(t or "", add_special_tokens=False).ids, 1] for t in (r.text for r in documents.collect()))
    by_document = {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(p.ids) == 4 * p.length
        by_document.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    assert sum(p.length for p in pieces) == sum(map(len, want))
    for r in documents.groupBy("doc_id").agg(F.count("*").alias("n"), F.first("text").alias("text")).where("n = 1").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        own = by_document[r.doc_id, len(ids)]
        assert [i for _, part in own for i in part] == ids and [s for s, _ in own] == [0, *np.cumsum([len(x) for _, x in own])[:-1]]


def test_every_sequence_has_the_mixture(spark, vocabulary):
    names = ["big"] * 12 + ["middle"] * 5 + ["small"] * 2 + [None]
    rows = [(i, "word " * (5 + 37 * i % 600), names[i * 7 % 20]) for i in range(1500)]
    rows.append((1500, "word " * 9, "rare"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    source = {i: s for i, _, s in rows}
    pieces = pack_documents(documents, vocabulary("word_bpe_49k.json"), sequence_tokens=512).collect()
    total, windows = Counter(), defaultdict(Counter)
    for p in pieces:
        total[source[p.doc_id]] += p.length
        windows[p.sequence_id][source[p.doc_id]] += p.length
    windows.pop(max(windows))
    for window in windows.values():
        assert sum(window.values()) == 512
        assert all(abs(window[s] - 512 * n / total.total()) <= LEAST_TURN for s, n in total.items())


def test_empty_tables(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack_documents(empty, vocabulary("word_bpe_49k.json")).collect() == []
    assert encode_documents(empty, vocabulary("byte_bpe_50k.tiktoken")).collect() == []
    assert count_tokens(empty, vocabulary("byte_bpe_50k.tiktoken")).collect() == []
