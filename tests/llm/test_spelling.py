import random

from pyspark.sql import functions as F

from pitchside.llm import spelling
from pitchside.llm.spelling import document_words, spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    """Variants by comparing every word with every other."""
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def variants(spark, counts):
    rows = spark.createDataFrame([(w, n, "other column") for w, n in counts.items()], "word string, times int, form string")
    words = rows.withColumn("k", F.explode(F.sequence(F.lit(1), "times")))
    found = [tuple(r) for r in spelling_variants(words).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_variants_equal_brute_force(spark):
    draw = random.Random(3)
    counts = {"".join(draw.choices("abé𝄞", k=draw.randint(5, 8))): draw.randint(3, 60) for _ in range(400)}
    counts |= {"x" * 3000: 9, "x" * 2999: 4, "x" * 2999 + "y": 4}
    assert variants(spark, counts) == brute_force(counts)


def test_a_full_filter_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_FILTER_WORDS", 2)
    draw = random.Random(4)
    counts = {"".join(draw.choices("abc", k=draw.randint(5, 6))): draw.randint(3, 30) for _ in range(200)}
    assert variants(spark, counts) == brute_force(counts)


def test_short_and_rare_words_are_left_out(spark):
    words = spark.createDataFrame([(w,) for w in ["word"] * 9 + ["words"] * 2 + ["sword" * 1] * 3 + [None, ""]], "word string")
    assert [tuple(r) for r in spelling_variants(words).collect()] == [("sword", None, "sword", 3, 0, None)]
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_of_odd_texts(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = {}
    for r in document_words(documents).collect():
        words.setdefault(r.doc_id, []).append(r.word)
    assert not {0, 1, 2} & set(words) and words[3] == ["a"]
    assert words[5][:5] == ["ÉtÉ", "déjà", "vu", "naïve", "straße"] and words[7] == ["x" * 5000]
