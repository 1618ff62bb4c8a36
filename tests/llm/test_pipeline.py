"""Stages of the corpus pipeline on small invented documents."""

import numpy as np

import corpus_pipeline


def passage(seed: int, n: int) -> str:
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 5_000, n))


def test_long_passages_stay_once_and_copies_leave_no_scraps(spark):
    shared, short = passage(1, 60), passage(2, 8)
    unspaced = "".join(chr(0x4E00 + i) for i in np.random.default_rng(3).integers(0, 5_000, 400))  # invented, no real text
    texts = {i: "\n".join([passage(10 + i, 150), shared, short, unspaced]) for i in range(3)}
    texts[7] = texts[0].replace("\n" + short, "\n" + short + " more")  # a near copy
    texts[8] = shared + "\n" + unspaced  # nothing of its own
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars int")
    got = {r.doc_id: r for r in corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_repeated_lines(spark, docs, ""), "").collect()}
    assert {i: r.text for i, r in got.items()} == {0: texts[0], **{i: passage(10 + i, 150) + "\n" + short for i in (1, 2)}}
    assert all(r.n_chars == len(r.text) for r in got.values())
