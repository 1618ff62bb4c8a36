"""Phrases whose words stand together far more often than apart, in each language.

Counting every phrase of up to five words means counting the suffixes of all pieces of text, cut off
after five words: the paths of a suffix tree. The tree is built in parts that fit into memory. Suffixes are
told apart by their first word; where too many begin alike, by their first two words, and so on (vertical
partitioning). Such prefixes are then grouped up to a budget of suffixes, each group builds its subtree by
itself, and a phrase's count is the total of the leaves below it. Suffixes end before the first rare
word or pair of words, since no phrase with one can be frequent, and each batch of text sends equal suffixes
once, with their number.

A phrase is scored by its weakest cut in two: the count that it has, over the count to expect if both parts
were strewn at random. Phrases that only occur within one longer phrase are left out.

A null text counts as empty, and a null language as ``und``. Repeated rows count again. A very long text is
treated as any other, and an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.llm.storage import saved
from starforge.llm.words import mix, record_slices, word_hashes
from starforge.sources.tables import read_source

LONGEST = 5  # words in a phrase
MIN_COUNT = 100
TOP = 2_000
GROUP_SUFFIXES = 2_000_000  # suffixes in a group: some 200 MB while its subtree is built
FILTER_BITS = 22
PAIR_SLICE = 1 << 16  # pair counts are added up in slices of this size,
PAIR_SLICES = 256  # of which there are at most so many: 16 million counts
END = b".,;:!?\n\x0b\x0c\r"  # characters that end a piece
_SAME = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + END, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(END))


class Text(NamedTuple):
    lang: str
    codes: np.ndarray  # each word's place in ``vocab``
    pieces: np.ndarray  # the piece that each word stands in
    vocab: pa.Array
    keys: np.ndarray  # of each word in ``vocab``, together with the language


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Text]:
    """The words of each batch's texts, by language."""
    for part in (p for batch in batches for p in record_slices(batch, "text")):
        for lang in part.column("lang").unique():
            rows = part.column("text").filter(pc.equal(part.column("lang"), lang))
            joined = b"\n".join(t.encode() for t in rows.to_pylist()).translate(_SAME)
            raw = np.frombuffer(b"\n" + joined + b"\n", np.uint8)
            inside = (raw != 32) & (raw != 10)
            edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
            starts, lengths = edges[::2], edges[1::2] - edges[::2]
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            words = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(joined.translate(None, b" \n")))
            words = words.dictionary_encode()
            yield Text(lang.as_py(), words.indices.to_numpy(), np.searchsorted(np.flatnonzero(raw == 10), starts), words.dictionary,
                       _keys(words.dictionary, lang.as_py()))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for text in _texts(batches):
        yield pa.RecordBatch.from_arrays([pa.repeat(text.lang, len(text.vocab)), text.vocab.cast(pa.string()),
                                          pa.array(np.bincount(text.codes, minlength=len(text.vocab)))], ["lang", "phrase", "f"])


def _keys(words: pa.Array, langs: pa.Array | str) -> np.ndarray:
    """A 64-bit hash of each word together with its language."""
    own = word_hashes(pa.array([langs]))[0] if isinstance(langs, str) else word_hashes(langs)
    return mix(word_hashes(words) ^ own)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _keys(batch.column("phrase"), batch.column("lang"))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("f")], ["key", "f"])


def _leaves(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``suffixes`` in order (ended ones hold -1), and the total of each one's counts."""
    if not len(suffixes):
        return suffixes, counts
    bits = int(suffixes.max() + 1).bit_length()
    packed = []  # several columns in one number, which sorts faster
    for at in range(0, LONGEST, 63 // bits):
        number = np.zeros(len(suffixes), np.int64)
        for column in suffixes.T[at:at + 63 // bits]:
            number = (number << bits) | (column + 1)
        packed.append(number)
    order = np.lexsort(packed[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for number in packed:
        new[1:] |= np.diff(number[order]) != 0
    starts = np.flatnonzero(new)
    return suffixes[order[starts]], np.add.reduceat(counts[order], starts)


def _has_bit(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)


class Frequent(NamedTuple):
    """Bits for the hashes of frequent words and pairs. Rare ones may share them, which costs traffic and changes no count."""
    words: np.ndarray
    pairs: np.ndarray

    def known(self, text: Text) -> np.ndarray:
        return _has_bit(self.words, (text.keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64))[text.codes]

    def pairs_in(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """Which words of a text begin a pair of frequent words in one piece, and the hash of the pair there."""
        known, keys = self.known(text), text.keys[text.codes]
        at = np.flatnonzero(known[:-1] & known[1:] & (text.pieces[:-1] == text.pieces[1:]))
        size = np.uint64(8 * len(self.pairs) - 1)
        return at, (mix(keys[at] * np.uint64(31) + keys[at + 1]) & size).astype(np.int64)


def _pair_counts(frequent: Frequent, min_count: int):
    """How many pairs of frequent words each hash has in a partition, as far as that matters, by slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(8 * len(frequent.pairs), np.int64)
        for text in _texts(batches):
            counts += np.bincount(frequent.pairs_in(text)[1], minlength=len(counts))
        slices = np.minimum(counts, min_count).astype(np.int32).reshape(-1, PAIR_SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(slices))), pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True) for x in slices])],
                                         ["slice", "counts"])
    return run


def _frequent_pairs(min_count: int):
    def run(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(pa.decompress(c.as_py(), 4 * PAIR_SLICE, "zstd", asbytes=True), np.int32).astype(np.int64) for c in rows["counts"])
        return pa.table({"slice": rows["slice"][:1], "bits": pa.array([np.packbits(total >= min_count, bitorder="little").tobytes()])})
    return run


def _frequent_suffixes(text: Text, frequent: Frequent) -> np.ndarray:
    """The suffixes of two to five words that stand in one piece and end before the first rare word or pair."""
    n, goes_on = len(text.codes), np.zeros(len(text.codes), bool)
    at, pairs = frequent.pairs_in(text)
    at = at[_has_bit(frequent.pairs, pairs)]
    goes_on[at] = True
    suffixes = np.full((len(at), LONGEST), -1, np.int32)
    suffixes[:, 0], rows = text.codes[at], np.arange(len(at))
    for depth in range(1, LONGEST):
        suffixes[rows, depth] = text.codes[at[rows] + depth]
        rows = rows[goes_on[np.minimum(at[rows] + depth, n - 1)]]
    return suffixes


def _packed(suffixes: np.ndarray) -> bytes:
    """Sorted suffixes as bytes: word by word, and the low bytes of all before the high ones, which makes them small."""
    planes = np.ascontiguousarray(suffixes.T, np.int32).view(np.uint8).reshape(LONGEST, -1, 4).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, n * LONGEST * 4, "zstd", asbytes=True), np.uint8).reshape(LONGEST, 4, n)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32).reshape(LONGEST, n).T


class Groups:
    """Which group the suffixes with a prefix belong to. Prefixes are hashed to ``slots``, and a slot has a group
    or, with too many suffixes for one, is divided by one word more."""

    def __init__(self, slots: int):
        self.slots, self.levels, self.count = slots, [], 0

    def add(self, loads: dict[int, int], budget: int, last: bool) -> bool:
        """Groups for the slots of one more word; True if some of them have to be divided."""
        level, filled = np.full(self.slots, self.count, np.int32), 0
        for slot, load in sorted(loads.items()):
            if load > budget and not last:
                level[slot] = -1
                continue
            if filled and filled + load > budget:
                self.count, filled = self.count + 1, 0
            level[slot], filled = self.count, filled + load
        self.count += 1
        self.levels.append(level)
        return bool((level < 0).any())

    def of(self, suffixes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each suffix its group (-1: none yet), the words in the group's prefixes, and its slot for one word more."""
        group, depth, prefix = np.full(len(suffixes), -1), np.zeros(len(suffixes), np.int64), np.zeros(len(suffixes), np.uint64)
        keys = np.append(keys, np.uint64(0))  # the place of -1, where a suffix has ended
        for i in range(min(len(self.levels) + 1, LONGEST)):
            prefix = mix(prefix * np.uint64(31) + keys[suffixes[:, i]]) if i else keys[suffixes[:, 0]]
            slot = (prefix >> np.uint64(FILTER_BITS)).astype(np.int64) & (self.slots - 1)
            if i < len(self.levels):
                open_ = group < 0
                group[open_], depth[open_] = self.levels[i][slot[open_]], i + 1
        return group, depth, slot


def _loads(frequent: Frequent, groups: Groups):
    """How many suffixes without a group fall into each slot for one word more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _texts(batches):
            suffixes = _frequent_suffixes(text, frequent)
            group, _, slot = groups.of(suffixes, text.keys)
            slots, counts = np.unique(slot[group < 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts)], ["slot", "load"])
    return run


def _to_groups(frequent: Frequent, groups: Groups):
    """The suffixes of each batch by group: the words used, the suffixes as places of these words, and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _texts(batches):
            suffixes = _frequent_suffixes(text, frequent)
            suffixes, counts = _leaves(suffixes, np.ones(len(suffixes), np.int64))
            group, depth, _ = groups.of(suffixes, text.keys)
            order = np.argsort(group, kind="stable")
            rows, place, used = [], np.full(len(text.vocab) + 1, -1, np.int32), np.zeros(len(text.vocab) + 1, bool)
            for some in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
                own = suffixes[some]
                used[:] = False
                used[own.reshape(-1)] = True
                words = np.flatnonzero(used[:-1])
                place[words] = np.arange(len(words))
                rows.append((int(group[some[0]]), int(depth[some[0]]), text.vocab.take(pa.array(words)).to_pylist(),
                             _packed(place[own]), counts[some].astype(np.int32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.repeat(text.lang, len(rows)), *(pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int32(), pa.int32(), pa.list_(pa.string()), pa.binary(), pa.binary())))], ["lang", "group", "depth", "words", "suffixes", "counts"])
    return run


def _subtree(min_count: int):
    """Frequent phrases of one group, read off its subtree. Phrases shorter than the group's prefixes may go
    on in other groups: they are all returned, to be added up."""
    def run(rows: pa.Table) -> pa.Table:
        lists = rows["words"].combine_chunks()
        words = lists.flatten().dictionary_encode()
        ends = np.cumsum(lists.value_lengths().to_numpy())
        places, parts, counts = words.indices.to_numpy(), [], [np.frombuffer(c, np.int32) for c in rows["counts"].to_pylist()]
        for end, size, packed, own in zip(ends, lists.value_lengths().to_pylist(), rows["suffixes"].to_pylist(), counts):
            parts.append(np.append(places[end - size:end], -1).astype(np.int32)[_unpacked(packed, len(own))])
        leaves, counts = _leaves(np.concatenate(parts), np.concatenate(counts).astype(np.int64))
        vocab, new, found, depth = words.dictionary.to_pylist(), np.arange(len(leaves)) == 0, [], rows["depth"][0].as_py()
        for size in range(1, LONGEST + 1):
            new[1:] |= np.diff(leaves[:, size - 1]) != 0
            nodes = np.flatnonzero(new)
            totals = np.add.reduceat(counts, nodes)
            wanted = (leaves[nodes, size - 1] >= 0) & ((totals >= min_count) | (size < depth)) if size > 1 else np.zeros(len(nodes), bool)
            found += [(" ".join([vocab[c] for c in row]), size, total)
                      for row, total in zip(leaves[nodes[wanted], :size].tolist(), totals[wanted].tolist())]
        columns = list(zip(*found)) or [[]] * 3
        return pa.table({"lang": pa.repeat(rows["lang"][0], len(found)), "phrase": pa.array(columns[0], pa.string()),
                         "size": pa.array(columns[1], pa.int32()), "f": pa.array(columns[2], pa.int64())})
    return run


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, budget: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of all phrases of two to five words that occur ``min_count`` times or more:
    (lang, phrase, f), for phrases also their ``size`` in words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = saved(docs.mapInArrow(_word_counts, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f")), "words")
    often = words.filter(F.col("f") >= min_count).mapInArrow(_with_keys, "key long, f long")
    words_often = np.zeros(1 << FILTER_BITS, bool)
    words_often[[r[0] for r in often.select(F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)).distinct().toLocalIterator()]] = True
    total = often.agg(F.sum("f")).first()[0] or 0
    slices = min(PAIR_SLICES, 1 << (total // (16 * PAIR_SLICE)).bit_length())
    frequent = Frequent(np.packbits(words_often, bitorder="little"), np.zeros(slices * PAIR_SLICE // 8, np.uint8))
    pairs = docs.mapInArrow(_pair_counts(frequent, min_count), "slice long, counts binary").groupBy("slice").applyInArrow(
        _frequent_pairs(min_count), "slice long, bits binary").orderBy("slice").collect()
    frequent = frequent._replace(pairs=np.frombuffer(b"".join(r["bits"] for r in pairs), np.uint8) if pairs else frequent.pairs)

    groups = Groups(1 << max(12, (8 * total // budget).bit_length()))
    slot = F.shiftrightunsigned("key", FILTER_BITS).bitwiseAND(groups.slots - 1)
    loads = often.groupBy(slot.alias("slot")).agg(F.sum("f").alias("load"))
    while groups.add({r["slot"]: r["load"] for r in loads.collect()}, budget, last=len(groups.levels) == LONGEST - 1):
        loads = docs.mapInArrow(_loads(frequent, groups), "slot long, load long").groupBy("slot").agg(F.sum("load").alias("load"))
    suffixes = docs.mapInArrow(_to_groups(frequent, groups), "lang string, group int, depth int, words array<string>, suffixes binary, counts binary")
    found = suffixes.groupBy("lang", "group").applyInArrow(_subtree(min_count), "lang string, phrase string, size int, f long")
    phrases = found.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count)
    return words, saved(phrases, "phrases")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang): lang, rank, phrase, a (its count), l and r (those
    of the two parts at its weakest cut), n (all words) and score, floor(1000 a n / (l r))."""
    words, phrases = phrase_counts(docs, min_count, budget)
    sizes = saved(words.groupBy("lang").agg(F.sum("f").alias("n")), "languages")
    known = words.filter(F.col("f") >= min_count).unionByName(phrases.drop("size"))

    word = F.split("phrase", " ")
    part = lambda first, count: F.array_join(F.slice(word, first, count), " ")
    # A longer phrase that always holds this one holds it with one word more as well.
    within = phrases.filter(F.col("size") > 2).select("lang", "f", F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    own = phrases.join(within, ["lang", "phrase"], "left").filter(F.coalesce("longer", F.lit(0)) < F.col("f"))

    cuts = own.join(sizes, "lang").select("lang", "phrase", F.col("f").alias("a"), "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
    cuts = cuts.withColumn("first", part(F.lit(1), F.col("k"))).withColumn("rest", part(F.col("k") + 1, F.col("size") - F.col("k")))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    score = F.expr("1000BD * CAST(a AS DECIMAL(16)) * CAST(n AS DECIMAL(18)) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Within parts first, so that no task sorts all phrases of a large language.
    parts = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).filter(F.col("rank") <= top)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, over all documents."""
    return collocations(read_source(spark, folder, "documents"))
