"""Stages of the corpus pipeline on documents made for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_documents_that_agree_by_four_fifths_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(200)]
    texts = {1: words, 2: words[:180] + [f"x{i}" for i in range(20)], 3: words[:170] + [f"y{i}" for i in range(30)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    # Of their sequences of five words, 1 and 2 share 81 %, 3 shares 73 % with either.
    assert sorted(r.doc_id for r in corpus_pipeline.keep_dissimilar(spark, docs, "").collect()) == [1, 3]
