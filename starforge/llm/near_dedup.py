"""Near-duplicate documents by order min-hash and banded alignment.

Exact copies are folded first: one text stands for all. Each text is a sequence of
overlapping runs of five words, every repeat of a run labelled with its number. Each of
``BANDS`` hash functions picks the two runs with the smallest hashes and keeps them in the
order of the text; texts that agree on such an ordered pair share a bucket. Unlike a plain
min-hash this tells reordered texts apart.

In every bucket each text is paired with the few texts that have the most words in common with
it, by a sketch of a fixed size, and with a common one. That holds a large group together without
all of its pairs. Then the buckets that still hold several classes get the words of their texts,
and every pair left that may be a link is verified where it lies, so no link between classes is
missed for want of partners and no list of all pairs is written. Such a pair belongs to the first
bucket that its texts share. Buckets beyond ``BLOCK`` texts are dealt into blocks that share the
common text; at the end the texts outside a bucket's largest class meet all of its blocks.

Each pair is verified by aligning the two word sequences within a band of diagonals. The
similarity is the share of the longer text's words that the alignment pairs with equal ones; pairs
of ``SIMILARITY`` or more are links, and linked texts form a class.

Words are compared without case and punctuation. Texts without words, null and empty ones
included, are copies of one another. A text of under five words is one run, so it only has exact
copies. Repeated rows share a class, and an empty table gives an empty result. Texts of any
length are aligned whole, a stretch at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.components import connected_components
from starforge.llm.groups import whole_groups
from starforge.llm.storage import saved
from starforge.llm.words import mix, record_slices, split_words, word_hashes
from starforge.sources.tables import read_source

RUN = 5
SIMILARITY = 0.8
BANDS = 16  # with a tenth of the words changed, 19 of 20 pairs still share a bucket
PARTNERS = 3  # of each text in a bucket, before the pairs between classes
BINS = 128
SLACK = 0.125  # three standard errors of a share of two thirds estimated from 128 bins
ROWS_AT_ONCE = 4_096  # words of a text aligned at once, so that the bit masks of long texts stay small
BLOCK = 1_000
PUNCTUATION = ".,;:!?()[]{}\"'`“”„«»‘’*_-"
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin."""
    words = split_words(texts)
    folded = pc.utf8_trim(pc.utf8_lower(words.vocab), characters=PUNCTUATION)
    real = pc.not_equal(folded, "").to_numpy(zero_copy_only=False)[words.codes]
    return word_hashes(folded)[words.codes[real]], np.concatenate([[0], np.cumsum(real)])[words.offsets]


def _runs(words: np.ndarray, offsets: np.ndarray, size: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all labelled runs of ``size`` words, and where each text's runs begin. Texts without words have none."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(lengths)), counts)
    first = np.arange(starts[-1]) - starts[text] + offsets[text]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = np.zeros(len(first), np.uint64)
    short = lengths < size
    for i in range(size):
        word = padded[first + i]
        if short.any():
            word = np.where(first + i < offsets[text + 1], word, np.uint64(0))
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + word
    runs = mix(runs)
    # Label repeats within a text: the n-th occurrence is a run of its own.
    keyed = runs ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keyed, kind="stable")
    same = np.concatenate([[False], keyed[order][1:] == keyed[order][:-1]])
    if same.any():
        at = np.arange(len(order))
        number = at - np.maximum.accumulate(np.where(same, 0, at))
        runs[order] += number.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return runs, starts


def ordered_minima(runs: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """Per text and band a hash of its two smallest runs, in the order in which they stand."""
    full = np.flatnonzero(np.diff(starts))
    out = np.zeros((len(starts) - 1, bands), np.uint64)
    if not len(full):
        return out
    begins, counts = starts[full], np.diff(starts)[full]
    for band in range(bands):
        order = mix(runs ^ mix(np.array([band + 1], np.uint64)))
        least = np.minimum.reduceat(order, begins)
        first = np.flatnonzero(order == np.repeat(least, counts))
        rest = order.copy()
        rest[first] = LAST
        second = np.minimum.reduceat(rest, begins)
        # One place for each text; runs are distinct within a text but for hash collisions.
        where_first = first[np.searchsorted(first, begins)]
        hits = np.flatnonzero(rest == np.repeat(second, counts))
        where_second = hits[np.searchsorted(hits, begins)]
        swapped = where_second < where_first
        a, b = np.where(swapped, second, least), np.where(swapped, least, second)
        out[full, band] = mix(a * np.uint64(0x9E3779B97F4A7C15) + b)
    return out


def signatures(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text one byte for each of ``BINS`` bins: of the smallest hash that falls in the bin, 0 for an
    empty bin. The share of equal bytes estimates how much two texts have in common."""
    out = np.zeros((len(starts) - 1, BINS), np.uint8)
    order = mix(runs ^ np.uint64(0x5851F42D4C957F2D))
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    cell = text * BINS + (order % np.uint64(BINS)).astype(np.int64)
    least = np.full(out.size, LAST)
    np.minimum.at(least, cell, order)
    filled = least != LAST
    out.reshape(-1)[filled] = (least[filled] >> np.uint64(20)) % np.uint64(255) + np.uint64(1)
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, from ``signatures``."""
    return ((a == b) & (a > 0)).sum(axis=1) / np.maximum(((a > 0) | (b > 0)).sum(axis=1), 1)


def _sketches(bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in record_slices(batch, "text", 8 << 20):
                words, offsets = _hashed_words(rows.column("text"))
                raw = words.tobytes()
                codes = (words >> np.uint64(48)).astype(np.uint16).tobytes()  # enough to align two texts that are alike
                prints = [xxhash.xxh3_128_digest(raw[8 * a:8 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
                runs = _runs(words, offsets)
                sketch = ordered_minima(*runs, bands).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_hash"), pa.array(prints, pa.binary()), pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(np.arange(0, sketch.size + 1, bands, dtype=np.int32), sketch.reshape(-1)),
                     pa.array([s.tobytes() for s in signatures(*_runs(words, offsets, 1))], pa.binary()),
                     pa.array([codes[2 * a:2 * b] for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    ["doc_id", "text_hash", "print", "n_words", "sketch", "signature", "words"])
    return run


def _candidates(classes: np.ndarray, lengths: np.ndarray, signs: np.ndarray, least: float, wanted: np.ndarray | bool = True) -> tuple[np.ndarray, ...]:
    """Places of the texts of different classes that may be links, both ways, and how much they have in common.
    Aligned words are words in common, so texts with too few of them, or of too different lengths, are no pair."""
    fits = (classes[:, None] != classes[None, :]) & (lengths[:, None] >= least * lengths[None, :])
    at, to = np.nonzero(fits & fits.T & wanted)
    alike = np.concatenate([np.zeros(0), *[estimated_similarity(signs[at[i:i + 50_000]], signs[to[i:i + 50_000]]) for i in range(0, len(at), 50_000)]])
    near = alike >= least / (2 - least) - SLACK
    return at[near], to[near], alike[near]


def _nearest_pairs(nearest: int, least: float):
    """For each text the ``nearest`` most alike, from rows sorted by (bucket, block)."""
    def pairs(nodes: np.ndarray, lengths: np.ndarray, signs: np.ndarray) -> np.ndarray:
        at, to, alike = _candidates(nodes, lengths, signs, least)
        if not len(at):
            return np.zeros((0, 2), np.int64)
        hub = np.bincount(at, alike).argmax()  # the text with most likely links
        order = np.lexsort([-alike, at])
        at, to = at[order], to[order]
        chosen = (np.arange(len(at)) - np.searchsorted(at, at) < nearest) | (to == hub)
        return np.column_stack([nodes[at[chosen]], nodes[to[chosen]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, ["bucket", "block"]):
            nodes, lengths, signs = rows["node"].to_numpy(), rows["n_words"].to_numpy(), _signatures_of(rows)
            found = [pairs(nodes[a:b], lengths[a:b], signs[a:b]) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1]
            if found:
                both = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])
    return run


def _signatures_of(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(rows.num_rows, BINS)


def _numbered(words: np.ndarray) -> np.ndarray:
    """The words in order of their codes, each with the number of its repeat."""
    words = np.sort(words)
    return (words.astype(np.uint64) << np.uint64(32)) + (np.arange(len(words)) - np.searchsorted(words, words)).astype(np.uint64)


def _links_between_classes(least: float):
    """Links that join the classes of a block, from rows sorted by (bucket, block): every pair that may be
    one is tried, the most alike first, unless links found before have joined its classes already."""
    def links(rows: pa.Table) -> Iterator[tuple[int, int]]:
        nodes, classes, lengths = rows["node"].to_numpy(), rows["class"].to_numpy().copy(), rows["n_words"].to_numpy()
        sketches = rows["sketch"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        first = np.ones((len(nodes), len(nodes)), bool)
        for column in sketches.T[:rows["band"][0].as_py()]:
            first &= column[:, None] != column[None, :]
        at, to, alike = _candidates(classes, lengths, _signatures_of(rows), least, np.triu(first))
        words = [np.frombuffer(w, np.uint16) for w in rows["words"].to_pylist()]
        numbered = {i: _numbered(words[i]) for i in np.union1d(at, to).tolist()}
        for i in np.argsort(-alike, kind="stable").tolist():
            a, b = int(at[i]), int(to[i])
            if classes[a] == classes[b]:
                continue
            x, y = numbered[a], numbered[b]
            common = (x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum()
            if common >= least * max(len(x), len(y)) - 1e-9 and aligned_similarity(words[a], words[b], least) >= least:
                classes[classes == classes[b]] = classes[a]
                yield int(nodes[a]), int(nodes[b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, ["bucket", "block"]):
            found = [link for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1 for link in links(rows.slice(a, b - a))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])
    return run


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of the longer sequence that the best alignment pairs with equal words; 0 if it is under ``least``.

    The alignment stays within the band of diagonals that ``least`` leaves open. One bit for each
    word of ``b`` tells whether the alignment of all words so far grows there; a word of ``a``
    updates all bits of the band at once.
    """
    n, m = len(a), len(b)
    needed = math.ceil(least * max(n, m) - 1e-9)
    if min(n, m) < needed or not needed:
        return float(n == m)
    if np.array_equal(a, b):
        return 1.0
    a, b = a.tolist(), b.tolist()
    flat = (1 << m) - 1  # no word of b is aligned yet
    for start in range(0, n, ROWS_AT_ONCE):
        rows = a[start:start + ROWS_AT_ONCE]
        low, high = max(0, start - (n - needed)), min(m, start + len(rows) + (m - needed))
        if low >= high:
            break
        places = dict.fromkeys(rows, 0)
        for place, word in enumerate(b[low:high]):
            if word in places:
                places[word] |= 1 << place
        window = (1 << (high - low)) - 1
        bits = before = (flat >> low) & window
        for word in rows:
            equal = bits & places[word]
            if equal:
                bits = ((bits + equal) | (bits - equal)) & window
        flat ^= (before ^ bits) << low
    aligned = m - flat.bit_count()
    return aligned / max(n, m) if aligned >= needed else 0.0


def _verify(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("words_a"), batch.column("words_b"))
            linked = pa.array([aligned_similarity(*(np.frombuffer(t.as_buffer(), np.uint16) for t in pair), least) >= least for pair in texts], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(linked), batch.column("b").filter(linked)], ["a", "b"])
    return run


def _blocks_of_mixed_buckets(entries: DataFrame, block: int) -> DataFrame:
    """``entries`` of buckets with several classes, dealt so that any two texts of different classes
    meet in a block: texts outside the largest class go to all blocks of their bucket."""
    sizes = entries.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n")).select(
        "bucket", F.col("main.class").alias("main"), F.ceil(F.col("n") / block).alias("blocks"),
        F.ceil((F.col("n") - F.col("main.n")) / block).alias("parts"), (F.col("n") - F.col("main.n")).alias("others"), "n").filter("others > 0")
    mixed = entries.drop("block").join(sizes, "bucket").withColumn("spot", F.xxhash64("node", "bucket"))
    own_block, own_part = F.pmod("spot", "blocks"), F.pmod(F.shiftright("spot", 20), F.col("parts"))
    in_all_parts = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: own_block * F.col("parts") + part)
    in_all_blocks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda at: at * F.col("parts") + own_part)
    return mixed.withColumn("block", F.explode(
        F.when(F.col("n") <= block, F.array(F.lit(0).cast("long")))
        .when(F.col("class") == F.col("main"), in_all_parts)
        .otherwise(F.array_union(in_all_parts, in_all_blocks)))).select(*entries.columns)


def _classes(members: DataFrame, found: DataFrame) -> DataFrame:
    """(node, component) of all ``members``; those without links are their own."""
    return saved(members.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "classes")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS,
                           partners: int = PARTNERS, block: int = BLOCK) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_hash, n_words, class_id (the smallest doc_id of
    its class) and kept, true for one row of each class (and exact repeats of that row)."""
    id_type = dict(docs.dtypes)["doc_id"]
    rows = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _sketches(bands), f"doc_id {id_type}, text_hash long, print binary, n_words long, sketch array<long>, signature binary, words binary")
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    # One row for each distinct text.
    texts = saved(rows.groupBy("print").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "texts")
    nodes = rows.join(texts.select("node"), F.col("row") == F.col("node"), "left_semi").filter("n_words > 0")
    entries = nodes.select(F.col("row").alias("node"), F.posexplode("sketch").alias("band", "value")).select(
        "node", "band", F.xxhash64("band", "value").alias("bucket"))
    sizes = saved(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("common")).filter("n > 1"), "buckets")
    entries = saved(entries.join(sizes, "bucket").select("bucket", "band", "node", "common", F.when(
        F.col("n") <= block, 0).otherwise(F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("n") / block))).cast("long").alias("block")), "entries")
    # Most texts share no bucket; only the words of the others are shuffled again.
    members = saved(rows.select(F.col("row").alias("node"), "n_words", "sketch", "signature", "words").join(entries.select("node").distinct(), "node", "left_semi"), "members")
    words = members.select("node", "words")
    across = entries.filter("node <> common").join(sizes.filter(F.col("n") > block).select("bucket"), "bucket", "left_semi").select(
        F.least("common", "node").alias("a"), F.greatest("common", "node").alias("b"))
    pairs = entries.select("bucket", "block", "node").join(members.select("node", "n_words", "signature"), "node").repartition(
        "bucket", "block").sortWithinPartitions("bucket", "block").mapInArrow(_nearest_pairs(partners, similarity), "a long, b long")
    pairs = saved(pairs.union(across).distinct(), "pairs")
    links = saved(pairs.join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b").mapInArrow(
        _verify(similarity), "a long, b long"), "links")
    components = _classes(members, connected_components(links))
    mixed = _blocks_of_mixed_buckets(entries.select("bucket", "block", "band", "node").join(components.withColumnRenamed("component", "class"), "node"), block)
    between = saved(mixed.join(members, "node").repartition("bucket", "block").sortWithinPartitions("bucket", "block").mapInArrow(
        _links_between_classes(similarity), "a long, b long"), "links_between")
    components = _classes(members, connected_components(between.union(components.filter("node <> component"))))
    classes = texts.join(components, "node", "left").select("print", "first_id", F.coalesce("component", "node").alias("component"), "node")
    first = classes.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("first")).select(
        F.col("component"), "first.first_id", "first.node")
    classes = saved(classes.select("print", "component").join(first, "component").select(
        "print", F.col("first_id").alias("class_id"), F.col("node").alias("class_node")), "classes")
    named = rows.drop("sketch", "signature", "words").join(classes, "print")
    return named.join(texts.select(F.col("node").alias("class_node"), F.col("print").alias("class_print")), "class_node").select(
        "doc_id", "text_hash", "n_words", "class_id",
        (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("print") == F.col("class_print"))).alias("kept"))


def keep_one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` (doc_id, text, and any other columns) with one document of each class."""
    kept = saved(near_duplicate_classes(docs, similarity).filter("kept").groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "rows"), "kept")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_d"), F.xxhash64("text").alias("_h")).join(
        kept, F.col("_d").eqNullSafe(F.col("_id")) & (F.col("_h") == F.col("_hash")))
    if not kept.filter("rows > 1").isEmpty():  # exact repeats of a kept row
        rows = rows.dropDuplicates(["_id", "_hash"])
    return rows.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "kept")
