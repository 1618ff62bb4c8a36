"""Operators that learn from the corpus, on tables that are empty or have nothing to learn (made-up rows)."""

from pyspark.sql import functions as F

from starforge.llm import language_id, licenses, toxicity


def test_no_language_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en"), (3, "  ", "fr")], "doc_id long, text string, lang string")
    for table, want in ((docs, {(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)}), (docs.limit(0), set())):
        models = language_id.train_languages(table)
        got = table.select("doc_id", language_id.identify_language(models, F.col("text")).alias("p")).select("doc_id", "p.*")
        assert {tuple(r) for r in got.collect()} == want


def test_blank_paragraphs_among_those_learned_from(spark):
    model = licenses.train_licenses([" \t", "", "an ordinary line about rivers and towns"] * 5)
    docs = spark.createDataFrame([(1, " \nReleased under the MIT License.\n\n"), (2, None), (3, " ")], "doc_id long, text string")
    assert [(r.doc_id, r.paragraph, r.family, r.confirmed) for r in licenses.scan_licenses(docs, model).collect()] == [(1, 1, "MIT", True)]
    assert licenses.sample_paragraphs(docs.filter("doc_id = 3")) == [] and licenses.scan_licenses(docs.limit(0), model).count() == 0


def test_no_labels_to_learn(spark):
    docs = spark.createDataFrame([(1, "you are a stupid moron"), (2, "a quiet walk"), (2, "a quiet walk"), (3, None)], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [(r.doc_id, r.s >= 0.5) for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()]
    assert sorted(scores) == [(1, True), (2, False), (2, False), (3, False)]
    assert docs.limit(0).select(model.score(F.col("text"))).count() == 0
