"""Each operator on small invented texts: its results, and odd rows (nulls, empty and long texts, repeats)."""

import os
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import (decontamination, embedding_dedup, language_id, licenses, line_dedup, lm_scoring, near_dedup, packing,
                           sharding, toxicity)
from starforge.llm.storage import saved

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], lm_scoring.VOCABULARY_FILE)
WORDS = [f"w{i}" for i in range(200)]


def text(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Invented documents: nulls in each column, empty, blank and very long texts, repeats, a column named as a result."""
    rows = [(i, text(i)) for i in range(12)] + [(1, text(1)), (20, text(1)), (21, None), (22, ""), (23, " \n "), (None, text(3)),
                                               (24, text(5, 9_000)), (25, "a"), (25, "a"), (26, "é" * 300)]
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, lang string, n_lines int")


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def test_lines_shared_by_many_documents_go(spark):
    docs = spark.createDataFrame([(i, f" Menu \nbody {i}\nmenu") for i in range(10)] + [(99, "MENU\t\n\nrare")], "doc_id long, text string")
    everywhere = {r.doc_id: (r.text, *r.line_counts) for r in line_dedup.dedup_lines(docs).collect()}
    assert everywhere[3] == ("body 3", 3, 2) and everywhere[99] == ("\nrare", 3, 1)
    first = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs, keep_first=True).collect()}
    assert first[0] == " Menu \nbody 0" and first[1] == "body 1"


def test_line_dedup_of_odd_rows(odd, empty):
    got = line_dedup.dedup_lines(odd, min_docs=3)
    assert got.count() == odd.count() and got.columns == [*odd.columns, "line_counts"]
    assert line_dedup.dedup_lines(empty).count() == 0


def test_near_copies_share_a_class(spark, odd, empty):
    base = text(50, 200).split()
    changed = [*base]
    changed[100] = "other"
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(changed)), (3, " ".join(base[100:] + base[:100])), (4, text(51, 200))],
                                 "doc_id long, text string")
    # The third text has the words of the first with its halves swapped: an edit distance far off.
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    kept = near_dedup.keep_one_of_each_class(odd)
    assert kept.columns == odd.columns
    words = [" ".join((r.text or "").split()) for r in odd.collect()]
    assert sorted(" ".join((r.text or "").split()) for r in kept.collect()) == sorted(set(words))
    assert near_dedup.keep_one_of_each_class(empty).count() == 0


@pytest.mark.parametrize("block", [8, 1_000])
def test_near_duplicate_classes_equal_all_pairs(spark, block):
    """Copies on both sides of the limit, in buckets that are whole and in buckets dealt into blocks."""
    random, texts = np.random.default_rng(8), []
    for i in range(60):
        words = text(70 + i % 2, 300).split()
        changed = 3 + 6 * (i % 12)
        at = random.integers(0, 300 - changed)
        words[at:at + changed] = [f"new{i}"] * changed
        texts.append(" ".join(words))
    words, offsets = near_dedup._hashed_words(pa.array(texts))
    parts = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    classes = np.arange(60)
    for i in range(60):
        for j in range(i):
            if near_dedup.aligned_similarity(parts[i], parts[j]) >= near_dedup.SIMILARITY:
                classes[classes == max(classes[i], classes[j])] = min(classes[i], classes[j])
    assert 2 < len(set(classes)) < 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs, block=block).collect()}
    assert [got[i] for i in range(60)] == classes.tolist()


def longest_common(a: list[int], b: list[int]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        row, last = [0], row
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("rows", [7, 4_096])
def test_alignment_equals_a_plain_computation(monkeypatch, rows):
    monkeypatch.setattr(near_dedup, "ROWS_AT_ONCE", rows)
    random, links = np.random.default_rng(3), 0
    for changes in range(1, 41):
        a = random.integers(0, 12, 60)
        b = a.tolist()
        for at in random.integers(0, 40, changes // 2):  # some words are replaced, some removed, some added
            b[at:at + random.integers(0, 3)] = [int(random.integers(0, 12))]
        share = longest_common(a.tolist(), b) / max(60, len(b))
        assert near_dedup.aligned_similarity(a, np.array(b)) == pytest.approx(share if share >= 0.8 else 0)
        links += share >= 0.8
    assert 5 < links < 35
    assert near_dedup.aligned_similarity(np.arange(100), np.arange(100)[::-1]) == 0


def test_texts_with_a_tenth_of_their_words_changed_are_near_copies(spark):
    rows = []
    for i in range(40):
        words = text(200 + i, 80).split()
        rows.append((2 * i, " ".join(words)))
        for at in np.random.default_rng(i).choice(80, 6, replace=False):
            words[at] = f"new{at}"
        rows.append((2 * i + 1, " ".join(words)))
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[2 * i] == 2 * i for i in range(40))
    assert sum(got[2 * i + 1] == 2 * i for i in range(40)) >= 38


def test_embedding_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((40, 16))
    x = np.repeat(centres, 5, axis=0) + 0.12 * random.standard_normal((200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, x[0].tolist()), (901, None), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [])]
    got = {r.vec_id: r for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.vstack([x, x[:1]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [got[i].n_links for i in [*range(200), 900]] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (901, 902, 903, 904))


def test_dense_groups_that_touch_are_one_component(spark):
    """Every vector of the two small groups has far more than a list of closer neighbours in its own group."""
    random = np.random.default_rng(5)
    a, b, c = np.linalg.qr(random.standard_normal((32, 3)))[0].T
    centres = np.vstack([np.tile(a, (30, 1)), np.tile(0.95 * a + np.sqrt(1 - 0.95 ** 2) * b, (30, 1)), np.tile(c, (400, 1))])
    x = centres + 0.01 * random.standard_normal(centres.shape)
    got = {r.vec_id: r for r in embedding_dedup.link_embeddings(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()}
    assert [(got[i].component_id, got[i].n_links) for i in range(460)] == [(0, 59)] * 60 + [(60, 399)] * 400


def test_recall_is_a_mean_over_linked_vectors(spark):
    """100 vectors without links, a group of 60 that was found whole, and 20 pairs of which 10 were found."""
    units = np.eye(121)[[*range(100), *[100] * 60, *np.repeat(range(101, 121), 2)]]
    components = [*range(100), *[100] * 60, *(160 + i - i % 2 * (i < 20) for i in range(40))]
    members = spark.createDataFrame([(i, c, bytearray(u.tobytes())) for i, (c, u) in enumerate(zip(components, units))],
                                    "node long, component long, unit binary")
    assert embedding_dedup._recall(members, 0.9, 1_000) == pytest.approx(80 / 100)
    assert embedding_dedup._recall(members.filter("node < 100"), 0.9, 1_000) == 1


def test_language_of_clear_texts(spark, odd):
    docs = spark.createDataFrame([(i, "the quick brown fox and the lazy dog", "en") for i in range(20)]
                                 + [(i, "der schnelle braune fuchs und der faule hund", "de") for i in range(20, 40)], "doc_id long, text string, lang string")
    models = language_id.train_languages(docs)
    got = language_id.predict_languages(models, pa.array(["the dog and the fox", "der hund und der fuchs", None, "12 34", ""])).to_pylist()
    assert [g["lang_pred"] for g in got] == ["en", "de", "und", "und", "und"]
    assert odd.select(language_id.identify_language(models, F.col("text")).alias("p")).filter("p.score BETWEEN 0 AND 1").count() == odd.count()


def test_shards_are_even_and_mostly_stay(spark, odd, empty):
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 10).collect()}
    after = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 11).collect()}
    assert set(np.bincount(list(before.values()))) == {300}
    assert np.mean([before[i] != after[i] for i in before]) < 0.35
    got = sharding.shard_documents(odd, 4).toPandas()
    assert got.groupby("shard").size().max() - got.groupby("shard").size().min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert sharding.shard_documents(empty, 4).count() == 0


def test_packing_is_whole_and_tight(odd, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = packing.pack_documents(odd, TOKENIZER, capacity=512).toPandas()
    want = []
    for r in odd.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(a, len(ids[a:a + 512]), zlib.crc32(ids[a:a + 512].tobytes())) for a in range(0, len(ids), 512)]
    assert sorted(zip(got.start, got.length, got.ids_crc32)) == sorted(want)
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 512
    assert got.sequence_id.nunique() <= np.ceil(got.length.sum() / 512) + 1
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_two_smaller_pieces_replace_one():
    assert packing.plan_sequences({7: 1, 2: 1, 1: 3}, 10)[0][0] == {7: 1, 2: 1, 1: 1}
    assert packing._tighter_pair(np.array([0, 0, 0, 1, 1, 0]), 5, 2) == (3, 4) or packing._tighter_pair(np.array([0, 0, 0, 1, 1, 0]), 5, 2) == (4, 3)


def test_licence_notices_are_named(spark, odd):
    model = licenses.train_licenses([text(i) for i in range(300)])
    docs = spark.createDataFrame([(1, f"{text(1)}\nReleased under the MIT License."), (2, text(2)), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.paragraph, r.family, r.confirmed) for r in licenses.scan_licenses(docs, model).collect()] == [(1, 1, "MIT", True)]
    assert licenses.scan_licenses(odd, model).count() == 0


def test_lattice_sums_over_all_splits():
    model = lm_scoring.initial_model(["▁a", "b", "▁ab"])
    chance = np.exp(model.log_chance)
    got = np.exp(lm_scoring.word_log_chances(model, pa.array(["ab", "a"])))
    assert got == pytest.approx([chance[0] * chance[1] + chance[2], chance[0]], rel=1e-6)


def test_language_model_scores_of_odd_rows(odd, empty):
    got = lm_scoring.score_texts(odd, F.col("doc_id") < 10, PIECES).toPandas()
    assert len(got) == odd.count() and np.isfinite(got.score).all() and (got.score < 0).all()
    assert (got.n_known <= got.n_tokens).all() and got.n_tokens.min() == 1
    assert lm_scoring.score_texts(empty, F.lit(True), PIECES).count() == 0


def test_longer_unseen_runs_are_less_likely(spark):
    docs = spark.createDataFrame([(0, text(1)), (1, "é" * 300), (2, "é" * 600)], "doc_id long, text string")  # invented runs without blanks
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") == 0, PIECES).collect()}
    assert got[2] < 1.8 * got[1] < 0


def test_misspelled_and_quoted_insults(odd, empty):
    # Invented insults, to test the lexicon.
    automaton = toxicity.build_automaton(["idiot", "scum"], ["grumb"])
    assert toxicity.word_edits(automaton, pa.array(["idiot", "idiott", "idot", "idoit", "scam", "scum", "grumbling", "idiotic"])).tolist() == [
        0, 1, 1, -1, -1, 0, 0, -1]
    counts = toxicity.hit_counts(automaton, pa.array(["you idiot", 'he was called "idiot" once', None, ""]))
    assert (counts > 0).tolist() == [[True, False, False], [False, False, True], [False] * 3, [False] * 3]
    labels = odd.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(odd, labels)
    assert odd.filter(model.score(F.col("text")) < 0.5).count() == odd.count()
    assert empty.select(model.score(F.col("text"))).count() == 0


def test_benchmark_passage_with_exchanged_words(spark, odd, empty):
    item = text(70, 30).split()
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{text(1)} {' '.join(changed)}, {text(2)}"), (2, text(3, 500)), (3, None)], "doc_id long, text string")
    for block in (1, 100):
        assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark, block).collect()] == [(1, 5)]
    assert decontamination.remove_contaminated(odd, benchmark).count() == odd.count()
    assert decontamination.remove_contaminated(odd, benchmark.limit(0)).count() == odd.count()


@pytest.mark.parametrize("size", [5, 10, 15, 20])
def test_short_items_are_found_wherever_words_changed(size):
    item = [f"w{i}" for i in range(size)]
    block = decontamination.index_benchmark(pa.table({"item_id": [1], "text": [" ".join(item)]}))
    texts = [" ".join(["before", *("other" if i in changed else w for i, w in enumerate(item)), "after"])
             for changed in combinations(range(size), size // 5)]
    assert sum(not found for found in decontamination.find_passages(block, pa.array(texts))) == 0


def test_kinds_of_text_are_learned_from_every_text(spark):
    # invented texts; the kinds to begin with know nothing of the second half of them
    docs = spark.createDataFrame([(i, "red green blue" if i % 2 else "one two three") for i in range(200)], "doc_id long, text string").coalesce(1)
    chunks = docs.select("doc_id", "text", F.lit(True).alias("learned")).mapInArrow(
        lm_scoring._chunks, "doc_ids array<long>, learned array<boolean>, lengths array<long>, codes binary, words array<string>").withColumn("chunk", F.lit(0).cast("long"))
    vocab = lm_scoring.common_words(chunks)
    assert set(vocab.to_pylist()) == {"red", "green", "blue", "one", "two", "three"}
    first = lm_scoring.first_kinds(docs.filter("doc_id % 2 = 1"), vocab, kinds=2)
    one, red = vocab.index("one").as_py(), vocab.index("red").as_py()
    assert first.log_chance[:, one].max() < -1.5
    fitted = lm_scoring.fit_kinds(first, chunks).log_chance
    assert fitted[:, one].max() > -1.2 and fitted[:, red].max() > -1.2


def test_large_rows_are_stored_a_few_per_file(spark):
    rows = saved(spark.range(10).coalesce(1), "few", rows_per_file=4)
    assert len(rows.inputFiles()) == 3 and rows.count() == 10
