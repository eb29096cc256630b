"""Classifiers, rules, licences and surrogates on small invented rows."""

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitchside.llm.licences import TEMPLATES, find_licences
from pitchside.llm.linear import dual_coordinate_descent
from pitchside.llm.perplexity import ORDER, ROW_BYTES, RUN_BYTES, _run_numbers, filter_by_rules, measure_documents, ngram_codes, ngram_model
from pitchside.llm.quality import score_quality, train_quality
from pitchside.llm.surrogates import entity_surrogates, replace_personal_data, without_personal_data
from pitchside.llm.toxicity import score_toxicity, train_toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose, of which some is junk and some has an invented insult."""
    rng = random.Random(2)
    words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(800)]
    rows, labels = [], []
    for i in range(700):
        text = [rng.choice(words) for _ in range(rng.randint(15, 120))]
        junk, toxic = i % 5 == 0, i % 7 == 0
        if toxic:
            text[rng.randrange(len(text))] = "zorblak" + rng.choice(["", "ig", "um"])
        if junk:
            text = [w.upper() + "!!" for w in text]
        rows.append((i, " ".join(text), "own"))
        labels.append((i, int(not junk), int(toxic)))
    rows += [(900, None, None), (901, "", None), (None, "ba da", None)]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, score string"),
        spark.createDataFrame(labels + [labels[0], (None, 1, 0), (5000, None, None)], "doc_id long, quality int, toxic int"),
        {i: (q, t) for i, q, t in labels},
    )


@pytest.mark.parametrize("column, train, score", [(0, train_quality, score_quality), (1, train_toxicity, score_toxicity)])
def test_held_out_accuracy(labelled, column, train, score):
    documents, labels, truth = labelled
    import zlib

    held = [(r.score, truth[r.row.doc_id][column]) for r in score(documents, train(documents, labels)).collect() if r.row.doc_id in truth and zlib.crc32(str(r.row.doc_id).encode()) % 5 == 0]
    assert len(held) > 80
    assert np.mean([(s >= 0.5) == bool(label) for s, label in held]) > 0.95
    nothing = train(documents, labels.where("false"))
    assert all(0 <= r.score <= 1 for r in score(documents, nothing).collect())


def test_dual_coordinate_descent_separates():
    rows = [(np.array([0]), np.array([1.0])), (np.array([1]), np.array([1.0])), (np.array([0, 2]), np.array([1.0, 0.5]))]
    weights = dual_coordinate_descent(rows, np.array([1, -1, 1]), 3)
    assert weights[0] > 0 > weights[1]


def discounts(counts):
    n = [max(sum(c == k for c in counts.values()), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), 0.95 * k) for k in (1, 2, 3)]


def plain_model(counts):
    """Modified Kneser-Ney probabilities of byte strings, order by order, from their counts."""
    orders = [counts]
    while len(next(iter(orders[-1]))) > 1:
        orders.append(Counter(g[1:] for g in orders[-1]))
    lower = {b"": 1 / 256}
    for own in reversed(orders):
        cut, total, left = discounts(own), Counter(), Counter()
        for g, c in own.items():
            total[g[:-1]] += c
            left[g[:-1]] += cut[min(c, 3) - 1]
        lower = {g: (c - cut[min(c, 3) - 1] + left[g[:-1]] * lower[g[1:]]) / total[g[:-1]] for g, c in own.items()}
    return lower


def test_ngram_model_equals_plain_one(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdé ", [9, 5, 3, 2, 1, 4], k=300)) for _ in range(40)] + ["", "abc", "abcd "]
    grams = [t.encode()[i : i + ORDER] for t in texts for i in range(len(t.encode()) - ORDER + 1)]
    want = plain_model(Counter(grams))
    rows = [(int(c), 1) for t in texts for c in ngram_codes(np.frombuffer(t.encode(), np.uint8))]
    got = {r["code"].to_bytes(ORDER, "big"): r for r in ngram_model(spark.createDataFrame(rows, "code long, count long")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[g].p - p) < 1e-9 and 0 < got[g].backoff < p for g, p in want.items())
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(4)
    for r in measure_documents(documents).collect():
        own = [got[texts[r.doc_id].encode()[i : i + ORDER]] for i in range(r.n_ngrams)]
        assert r.log_perplexity is None if not own else abs(r.log_perplexity + np.mean([np.log(g.backoff if g["count"] == 1 else g.p) for g in own])) < 1e-5


def test_runs_are_bounded_by_bytes(spark):
    rng = np.random.default_rng(3)
    sizes = np.concatenate((rng.integers(ROW_BYTES, 200_000, 5000), [3 * RUN_BYTES], rng.integers(ROW_BYTES, 5000, 5000)))
    batches = [pa.array(sizes[i : i + 700]) for i in range(0, len(sizes), 700)]
    runs = np.concatenate([r.to_numpy() for r in _run_numbers.func(iter([*batches, pa.array([], pa.int64())]))])
    assert len(runs) == len(sizes) and (np.diff(runs) >= 0).all()
    for run in np.unique(runs):
        assert sizes[runs == run][:-1].sum() < RUN_BYTES


def test_perplexity_rejects_noise(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=80)), "x") for i in range(600)]
    rows += [(i, " ".join("".join(rng.choices("bcdfghjkqwxyzaeiou0189", k=6)) for _ in range(80)), "x") for i in range(600, 620)]
    kept = {r.doc_id for r in filter_by_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert not kept & set(range(600, 620)) and len(kept) > 570


def test_copies_do_not_move_perplexity_bands(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=80)), "x") for i in range(300)]
    rows += [(i, " ".join("".join(rng.choices("bcdfghjkqwxyzaeiou0189", k=6)) for _ in range(80)), "x") for i in range(300, 320)]
    copies = [(1000 + i, rows[7][1], "x") for i in range(400)]
    judge = lambda rows: {r.doc_id: r for r in filter_by_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)).collect()}
    alone, among = judge(rows), judge(rows + copies)
    assert len(among) == len(rows) + len(copies)
    assert all(r.kept == among[i].kept and abs(r.log_perplexity - among[i].log_perplexity) < 1e-5 for i, r in alone.items())
    assert {among[i].kept for i, _, _ in copies} == {alone[7].kept}


def brute_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_rule_measures(spark, texts):
    texts = texts + ["a b\na b\n \n a b\n# *|<>\n" * 4, "one two three four five six seven eight " * 2 + "rest"]
    rows = [(i, t, "en" if i % 2 else None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in filter_by_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    for i, t, _ in rows:
        r, want = got[i], brute_measures(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)
    assert filter_by_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_licences(spark):
    notices = [(family, t) for family, own in TEMPLATES.items() for t in own]
    rows = [(i, f"Some text.\n\n{t}\nMore.") for i, (_, t) in enumerate(notices)]
    rows += [(900, None), (901, ""), (902, "He lost his driving licence yesterday."), (903, "no notice"), (904, "Released under the Apache License version 2.0, see file")]
    got = {r.doc_id: r for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (family, text) in enumerate(notices):
        if i in got:  # a notice whose words don't name licensing isn't looked at
            assert (got[i].family, got[i].confirmed, got[i].paragraph_no) == (family, True, 2), text
    assert len([i for i in got if i < 900]) >= len(notices) - 2
    assert got[902].family == "unknown" and not got[902].confirmed
    assert got[904].family == "Apache"
    assert not {900, 901, 903} & got.keys()


def test_notices_that_are_no_templates(spark):
    """Each paragraph that names licensing gives one row, known or not."""
    notices = [
        ("MIT", "The code is free to use under the MIT License."),
        ("Apache", "Source code is licensed under Apache License 2.0 unless noted."),
        ("GPL", "You can copy this game under the GNU General Public License."),
        ("BSD", "All examples are released under the BSD license."),
        ("CC BY-SA", "Articles are licensed under CC BY-SA 3.0."),
        ("public domain", "The drawings were released into the public domain."),
        ("unknown", "Licencia."),
        ("unknown", "Copyrighted"),
        ("unknown", "Her pilot licence expired in May."),
        ("unknown", "The landlord refused permission for a dog."),
    ]
    rows = [(i, t, "x") for i, (_, t) in enumerate(notices)]
    rows += [(50, "Plain words. " * 40_000 + "\n" + notices[0][1], "x"), (51, notices[1][1], "x"), (51, notices[1][1], "x")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string, family string")).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _, _ in rows)
    got = {r.doc_id: r for r in found}
    assert [got[i].family for i in range(len(notices))] == [f for f, _ in notices]
    assert all(0 < r.probability <= 1 for r in found) and got[50].family == "MIT"
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_wrapped_licences(spark):
    # The opening of the MIT permission text as it stands in files.
    notice = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    )
    share_alike = TEMPLATES["CC BY-SA"][1]
    wrap = lambda text, mark="", width=72: "\n".join(mark + line for line in textwrap.wrap(text, width))
    rows = [(1, notice), (2, wrap(notice)), (3, "#!/bin/sh\n#\n" + wrap(notice, "# ")), (4, "/*\n" + wrap(notice, " * ") + "\n */\ncode"), (5, wrap(share_alike, "// ", 50))]
    rows += [(6, "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.")]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family, r.confirmed) for r in got) == [
        (1, 0, "MIT", True), (2, 0, "MIT", True), (3, 2, "MIT", True), (4, 1, "MIT", True), (5, 0, "CC BY-SA", True), (6, 0, "MIT", True), (6, 1, "Apache", True),
    ]
    assert {r.paragraph for r in got if r.doc_id < 5} == {notice}


def test_surrogates(spark):
    # All personal data here are made up.
    rows = [
        (1, "Call +1 (017) 555-7713 or (017) 555-7713, card 4417744280351547."),
        (2, "4417-7442-8035-1547 is Mr. John Smith's; ask Mrs Jane Smith at jane@mail.example.com or JANE@mail.example.com"),
        (3, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" from 97.51.17.173'),
        (4, "г-жа Анна Петрова"),
        (5, "Version 1.2.3.4.5 of 2024-01-02 has 12345 lines, see page 7."),
        (6, None),
        (7, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    new = {r.row.doc_id: r for r in replace_personal_data(documents, "key").collect()}
    for private in ("555-7713", "4417744280351547", "7442-8035", "John", "Smith", "Jane", "jane", "JANE", "04dbebab", "97.51.17.173", "Анна", "Петрова"):
        assert all(private not in (r.text or "") for r in new.values()), private
    long, short = re.fullmatch(r"Call \+1 (\(\d{3}\) \d{3}-\d{4}) or (\(\d{3}\) \d{3}-\d{4}), card \d{16}\.", new[1].text).groups()
    assert long == short  # one number, however it is written
    assert new[2].text.replace("-", "")[:16] == new[1].text[-17:-1]
    man, woman = re.search(r"Mr\. (\w+ \w+)'s; ask Mrs (\w+ \w+) at", new[2].text).groups()
    assert man.split()[1] == woman.split()[1]
    assert re.fullmatch(r'token = "[0-9a-f]{40}" from \d+\.\d+\.\d+\.\d+', new[3].text)
    assert re.fullmatch(r"г-жа [А-Яа-я]+ [А-Яа-я]+", new[4].text)
    assert [(new[i].text, new[i].n_entities) for i in (5, 6, 7)] == [(rows[4][1], 0), (None, 0), ("", 0)]
    assert without_personal_data(documents, "key").columns == documents.columns


def test_different_numbers_keep_different_surrogates(spark):
    numbers = spark.range(3000).selectExpr("id doc_id", "concat('+1 (017) 555-', lpad(id, 4, '0'), ' and 10.0.', id div 250, '.', id % 250) text")
    pairs = entity_surrogates(numbers, "key").collect()
    assert len(pairs) == len({p.new for p in pairs}) == 6000


def test_people_of_one_family_stay_different(spark):
    # Made-up names.
    given = [a + b + c for a in ("Jo", "Pe", "Ka", "Mi") for b in ("ha", "te", "ri") for c in ("n", "r", "s")]
    documents = spark.createDataFrame([(i, f"Mr {name} Smith") for i, name in enumerate(given)], "doc_id long, text string")
    new = [r.text.split() for r in replace_personal_data(documents, "key").collect()]
    assert len({family for _, _, family in new}) == 1 and len({name for _, name, _ in new}) == len(given)
    assert {p.entity for p in entity_surrogates(documents, "key").collect()} == {f"{name} smith".lower() for name in given}


def test_names_are_replaced_without_their_title_too(spark):
    # Made-up names.
    text = "Mr John Will Smith called. John Will Smith said that Smith's dog will bark. Will John go? Smithson won't. Anna Weiß met Frau Anna Weiß."
    documents = spark.createDataFrame([(1, text), (2, "John Smith has no title here.")], "doc_id long, text string")
    new = {r.row.doc_id: r for r in replace_personal_data(documents, "key").collect()}
    john, will, smith, anna, weiss = re.match(r"Mr (\w+) (\w+) (\w+) called.*Frau (\w+) (\w+)\.$", new[1].text).groups()
    assert new[1].text == f"Mr {john} {will} {smith} called. {john} {will} {smith} said that {smith}'s dog will bark. Will {john} go? Smithson won't. {anna} {weiss} met Frau {anna} {weiss}."
    assert new[1].n_entities == 6 and new[2].text == documents.where("doc_id = 2").first().text


def rewritten(spark, *texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(replace_personal_data(documents, "key").collect(), key=lambda r: r.row.doc_id)]


def test_long_secrets_and_names_leave_nothing_behind(spark):
    # All secrets and names here are made up.
    long_key, token = "0123456789abcdef" * 40, "sk-" + "aB3" * 400
    new = rewritten(spark, f"key {long_key} end", f"token {token}.", "Mr Alpha Bravo Charlie Delta Echo left", f"Mr {'Foxtrot ' * 5000}ran")
    assert re.fullmatch(r"key [0-9a-f]{640} end", new[0]) and long_key[:32] not in new[0]
    assert re.fullmatch(r"token sk-[A-Za-z0-9]{1200}\.", new[1]) and "aB3aB3" not in new[1]
    assert re.fullmatch(r"Mr \w+ \w+ \w+ \w+ \w+ left", new[2]) and not re.search("Alpha|Bravo|Charlie|Delta|Echo", new[2])
    assert "Foxtrot" not in new[3] and new[3].endswith(" ran")


def test_a_person_keeps_one_surrogate_in_every_form_of_the_name(spark):
    # All names here are made up.
    new = rewritten(spark, "Mr. O'Neil's dog. O'Neil left.", "Mr John Smith came. Mr John sat. Mr Smith ate. John slept.", "Mrs Anne-Marie Low and Anne-Marie")
    neil = re.fullmatch(r"Mr\. (\w+)'s dog\. (\w+) left\.", new[0]).groups()
    assert neil[0] == neil[1] != "Neil"
    john, smith, *again = re.fullmatch(r"Mr (\w+) (\w+) came\. Mr (\w+) sat\. Mr (\w+) ate\. (\w+) slept\.", new[1]).groups()
    assert again == [john, smith, john] and john != smith
    anne, marie, *again = re.fullmatch(r"Mrs (\w+)-(\w+) \w+ and (\w+)-(\w+)", new[2]).groups()
    assert again == [anne, marie]


def test_shared_surrogates_never_stop_the_run(spark, monkeypatch):
    monkeypatch.setattr("pitchside.llm.surrogates.shares_surrogates", lambda *args: True)
    new = rewritten(spark, "Mr Smith of smith@mail.example.com")  # made up
    assert "mith" not in new[0] and len(new[0]) > 60
    assert rewritten(spark) == []
