"""The pipeline's stages over small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    rng = random.Random(9)
    words = ["w" + "".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(30)]
    texts += [texts[0], texts[1].upper(), texts[2] + " more", "12345 !!", None, "my password = abcdefgh1234"]  # made up
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "xx", None, len(t or "")) for i, t in enumerate(texts)], schema)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["language"] == set(range(36)) - {33, 34}
    assert kept["exact_copies"] == kept["language"] - {30, 31}
    assert set(range(30)) <= kept["near_copies"] and kept["secrets"] == kept["near_copies"]
    assert docs.filter("doc_id = 35").first().text == "my [SECRET]"
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == kept["secrets"]
