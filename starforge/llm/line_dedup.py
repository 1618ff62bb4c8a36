"""Removing lines that many documents share: navigation bars, footers, notices, copied paragraphs.

A line's key is the line without white space at its ends and with A-Z in lower case. Lines
whose key stands in at least ``min_docs`` documents are dropped, everywhere or (``keep_first``)
everywhere but at their first occurrence. With ``long_only``, lines shorter than a passage have no
key and stay.

Most lines occur once, so they never leave their task. Two Bloom filters over the key
hashes, one of those seen once and one of those seen twice, tell which lines may repeat;
only these suspects are shuffled, counted exactly by 128-bit fingerprint, and given a first
occurrence. The filters can suspect too many lines, never too few, so their size changes
the traffic and not the result.

Null and empty texts hold one empty line; empty lines have no key and always stay. Repeated
rows count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.storage import saved
from starforge.sources.tables import read_source

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_LINE = 16
SLICE_BITS = 20  # a filter is built in slices of 2^20 bits
MAX_FILTER_BITS = 28  # 32 MB, the most that is broadcast; a larger filter is folded to this
PROBES = 3
PASSAGE_WORDS = 50  # a line with as many words is a passage,
PASSAGE_CHARACTERS = 300  # and so is one of their usual length, since some scripts have no blanks


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _fingerprint(line: Column, long_only: bool = False) -> Column:
    """128 bits of the line's key; null for a line without one."""
    key = F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)
    is_passage = (F.length(key) >= PASSAGE_CHARACTERS) | (
        (F.length(key) >= 2 * PASSAGE_WORDS - 1) & (F.size(F.split(key, r"\s+")) >= PASSAGE_WORDS))
    return F.when(is_passage if long_only else key != "", F.unhex(F.md5(key)))


def _places(keys: pa.Array, bits: int) -> np.ndarray:
    """The PROBES bit positions of each 16-byte key, all within one slice of the filter."""
    raw = np.frombuffer(b"".join(keys.to_pylist()), dtype=np.uint64).reshape(-1, 2)
    base = (raw[:, 0] & np.uint64((1 << bits) - 1)) >> np.uint64(SLICE_BITS) << np.uint64(SLICE_BITS)
    inside = np.stack([raw[:, 1] >> np.uint64(SLICE_BITS * i) for i in range(PROBES)], axis=1)
    return base[:, None] | (inside & np.uint64((1 << SLICE_BITS) - 1))


def _positions(bits: int):
    """For each batch, the bits that its lines set, by slice: once for those of a key that
    the batch has once, and again for those of a key that it has several times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column(0).flatten().value_counts()
            if not len(counts):
                continue
            places = _places(counts.field(0), bits)
            again = places[counts.field(1).to_numpy() > 1]
            marks = np.concatenate([np.unique(places), np.unique(again)]).astype(np.int64)
            marks.sort()
            slices, starts = np.unique(marks >> SLICE_BITS, return_index=True)
            inside = np.split((marks & ((1 << SLICE_BITS) - 1)).astype(np.uint32), starts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(slices), pa.array([x.tobytes() for x in inside], pa.binary())], ["slice", "marks"])
    return run


def _seen_twice(group: pd.DataFrame) -> pd.DataFrame:
    """Merge one slice: what is already in the once-seen filter goes into the twice-seen one."""
    once, twice = np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
    for marks in group["marks"]:
        at = np.frombuffer(marks, np.uint32)
        repeated = at[1:][at[1:] == at[:-1]]
        twice[at[once[at]]] = True
        twice[repeated] = True
        once[at] = True
    return pd.DataFrame({"slice": group["slice"].iloc[:1], "twice": [np.packbits(twice).tobytes()]})


def repeated_line_filter(keys: DataFrame, n_lines: int) -> np.ndarray:
    """The twice-seen filter over ``keys.keys`` as packed bits, at most 2^MAX_FILTER_BITS of them."""
    bits = max(SLICE_BITS, int(np.ceil(np.log2(max(1, n_lines) * BITS_PER_LINE))))
    slices = (keys.select("keys").mapInArrow(_positions(bits), "slice long, marks binary")
              .groupBy("slice").applyInPandas(_seen_twice, "slice long, twice binary"))
    kept = min(bits, MAX_FILTER_BITS)
    folded = slices.groupBy((F.col("slice") % (1 << (kept - SLICE_BITS))).alias("slice")).agg(
        F.collect_list("twice").alias("parts")) if bits > kept else slices.select("slice", F.array("twice").alias("parts"))
    out = np.zeros((1 << (kept - SLICE_BITS), (1 << SLICE_BITS) // 8), np.uint8)
    for row in folded.toLocalIterator():
        for part in row["parts"]:
            out[row["slice"]] |= np.frombuffer(part, np.uint8)
    return out.reshape(-1)


def _suspects(shared_filter, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_filter.value
        for batch in batches:
            lists = batch.column("keys")
            keys = lists.flatten()
            if not len(keys):
                continue
            at = _places(keys, bits).astype(np.int64)
            hit = ((table[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))[hit]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("text_hash").take(pa.array(rows)),
                 keys.filter(pa.array(hit))], ["doc_id", "text_hash", "key"])
    return run


def dedup_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, long_only: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, and any other columns) with ``text`` shortened, plus the struct
    ``line_counts`` (n_lines before dropping, n_dropped)."""
    spark = docs.sparkSession
    text_hash = F.xxhash64("text")
    fingerprint = lambda line: _fingerprint(line, long_only)
    keys = saved(docs.select(F.col("doc_id"), text_hash.alias("text_hash"), F.array_distinct(F.filter(
        F.transform(_lines(F.col("text")), fingerprint), lambda k: k.isNotNull())).alias("keys")), "line_keys")
    n_lines = keys.agg(F.sum(F.size("keys"))).first()[0] or 0
    packed = repeated_line_filter(keys, n_lines)
    bits = int(np.log2(len(packed) * 8))
    suspects = keys.mapInArrow(_suspects(spark.sparkContext.broadcast(packed), bits),
                               f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, key binary")
    repeated = saved(suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_hash")).alias("first"))
                     .filter(F.col("n") >= min_docs).drop("n") if keep_first else
                     suspects.groupBy("key").count().filter(F.col("count") >= min_docs).select("key"), "repeated_lines")
    is_first = F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")) if keep_first else F.lit(False)
    drops = (suspects.join(repeated, "key").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "key", is_first.alias("stays"))
             .groupBy("_id", "_hash").agg(F.collect_set(F.when(~F.col("stays"), F.col("key"))).alias("_gone"),
                                          F.collect_set(F.when(F.col("stays"), F.col("key"))).alias("_once")))
    found = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_d"), text_hash.alias("_h")).join(
        drops, F.col("_d").eqNullSafe(F.col("_id")) & (F.col("_h") == F.col("_hash")), "left")
    lines = _lines(F.col("doc.text"))
    marks = F.transform(lines, fingerprint)
    stays = lambda i: (F.get("_marks", i).isNull() | ~(
        F.array_contains("_gone", F.get("_marks", i))
        | (F.array_contains("_once", F.get("_marks", i)) & (F.array_position("_marks", F.get("_marks", i)) != i + 1))))
    found = found.withColumn("_lines", lines).withColumn("_marks", F.when(F.col("_id").isNotNull() | F.col("_hash").isNotNull(), marks))
    kept = F.when(F.col("_marks").isNull(), F.col("_lines")).otherwise(F.filter("_lines", lambda _, i: stays(i)))
    found = found.withColumn("_kept", kept)
    columns = [F.concat_ws("\n", "_kept").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "line_counts"]
    return found.select(*columns, F.struct(F.size("_lines").cast("long").alias("n_lines"), (
        F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped")).alias("line_counts"))


def shared_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every line found in at least ten documents; per document the line counts and a digest of what is left."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "line_counts.n_lines", "line_counts.n_dropped",
                                    F.sha2(F.col("text"), 256).alias("kept_sha256"))


SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (key IN (SELECT key FROM shared)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (key NOT IN (SELECT key FROM shared)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""
