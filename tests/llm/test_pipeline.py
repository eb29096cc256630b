"""Stages of the corpus pipeline on small invented rows."""

import corpus_pipeline


def test_stages_after_the_classifier(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    # The name, address and texts are made up for the test.
    rows = [(1, "Same text", "a"), (2, "same TEXT", "a"), (3, prose, "b"), (4, prose + " more", "b"), (5, "Write to jane.roe@example.org today", None), (6, None, "a"), (7, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.drop_equal_texts(spark, docs, "")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5, 7]  # null counts as empty
    left = corpus_pipeline.drop_near_copies(spark, left, "")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 5, 7]
    left = corpus_pipeline.replace_private_data(spark, left, "")
    texts = {r.doc_id: r.text for r in left.collect()}
    assert left.columns == docs.columns and texts.keys() == {2, 3, 5, 7}
    assert "jane.roe" not in texts[5] and "@" in texts[5] and texts[3] == prose
    pieces = corpus_pipeline.pack_sequences(spark, left, "").collect()
    assert {p.doc_id for p in pieces} == {2, 3, 5, 7}
    assert all(sum(p.length for p in pieces if p.doc_id == q.doc_id) == q.doc_tokens for q in pieces)
