"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder), where ``folder`` holds the other input tables, and
returns what it keeps. ``run`` writes each result as Parquet and reads it again for the next
stage, so a failed stage starts from the last written one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.decontamination import remove_contaminated
from starforge.llm.line_dedup import dedup_lines
from starforge.llm.near_dedup import keep_one_of_each_class
from starforge.llm.packing import TOKENIZER_FILE, pack_documents
from starforge.llm.storage import saved
from starforge.llm.toxicity import train_toxicity
from starforge.sources.tables import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    model = train_toxicity(docs, read_source(spark, folder, "labels"))
    return docs.filter(model.score(F.col("text")) < 0.5)


def _with_length(shortened: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the shortened text."""
    return shortened.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten documents or more share stay only where they occur first."""
    return _with_length(dedup_lines(docs, keep_first=True), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Passages that the others still share stay only where
    they occur first; taken out earlier, they would leave scraps of copies that no longer look alike."""
    shortened = dedup_lines(saved(keep_one_of_each_class(docs), "distinct_documents"), min_docs=2, keep_first=True, long_only=True)
    return _with_length(shortened.filter((F.col("line_counts.n_dropped") == 0) | F.col("text").rlike(r"\S")), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contaminated(docs, read_source(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_source(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
