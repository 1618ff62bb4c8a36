"""Finding benchmark passages in training documents, also where words were exchanged.

Both sides become word sequences. Fixed masks over a few consecutive words hash the words at
some positions and ignore the others, so a changed word under an ignored position does not
hide a match. Hashes that the benchmark has too lead to places where the two texts may run
in parallel; there they are compared word by word. A document holds a passage if, in some
stretch of ``WINDOW`` words (or in the whole item if that is shorter), at least ``AGREEMENT``
of the words are the same.

The benchmark is the query side: it is read in blocks of bounded size, and every block is
matched with all documents in one pass. Words are compared without case and punctuation.
Null and empty texts, and items shorter than five words, match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.words import mix, split_words, text_slices
from starforge.sources.tables import read_source

MASKS = ("11111", "1111011", "11011011")
SHORT_MASKS = ("1111", "10111", "11011", "11101")  # with these, no item that fits into one window is missed
SHORTEST = 5
WINDOW = 20
AGREEMENT = 0.8
BLOCK_ITEMS = 20_000  # benchmark items matched in one pass
PUNCTUATION = ".,;:!?()[]{}\"'`“”„«»‘’*_-"
MATCH_TYPE = "array<struct<item_id:{item}, start:int, words:int, same:int>>"


class BenchmarkBlock(NamedTuple):
    items: pa.Array       # their ids
    vocab: pa.Array       # words of the block
    words: np.ndarray     # the items' words, as places in ``vocab`` from 1
    offsets: np.ndarray
    hashes: list[np.ndarray]  # per mask, sorted
    places: list[np.ndarray]  # per mask, where in ``words`` each hash begins


def _clean_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word codes without those that are only punctuation, the texts' offsets, and the words."""
    words = split_words(texts)
    folded = pc.utf8_trim(pc.utf8_lower(words.vocab), characters=PUNCTUATION)
    real = pc.not_equal(folded, "").to_numpy(zero_copy_only=False)[words.codes]
    return words.codes[real], np.concatenate([[0], np.cumsum(real)])[words.offsets], folded


def _masked_hashes(words: np.ndarray, offsets: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the words under ``mask`` at each place where it fits into one text and all those
    words are known (not 0); and these places."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    fits = np.ones(n, bool)
    for back in range(1, len(mask)):
        ends = offsets[1:-1] - back
        fits[ends[(ends >= 0) & (ends < n)]] = False
    for i, bit in enumerate(mask):
        if bit == "1":
            fits &= words[i:i + n] != 0
    at = np.flatnonzero(fits)
    out = np.zeros(len(at), np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[at + i].astype(np.uint64))
    return out, at


def index_benchmark(items: pa.Table) -> BenchmarkBlock:
    """``items`` (item_id, text), at most BLOCK_ITEMS of them."""
    codes, offsets, folded = _clean_words(items["text"].combine_chunks())
    encoded = folded.take(pa.array(codes)).dictionary_encode()
    words = encoded.indices.to_numpy().astype(np.int64) + 1
    hashes, places = [], []
    sizes = np.repeat(np.diff(offsets), np.diff(offsets))
    for mask in MASKS + SHORT_MASKS:
        found, at = _masked_hashes(words, offsets, mask)
        if mask in SHORT_MASKS:
            short = (sizes[at] >= SHORTEST) & (sizes[at] <= WINDOW)
            found, at = found[short], at[short]
        order = np.argsort(found, kind="stable")
        hashes.append(found[order])
        places.append(at[order])
    return BenchmarkBlock(items["item_id"].combine_chunks(), encoded.dictionary, words, offsets, hashes, places)


def _parallels(block: BenchmarkBlock, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct (text, item, shift) where a masked hash of the item occurs in the text; ``shift``
    is where the item's first word would stand among ``words``."""
    found = []
    for mask, hashes, places in zip(MASKS + SHORT_MASKS, block.hashes, block.places):
        if not len(hashes):
            continue
        own, at = _masked_hashes(words, offsets, mask)
        low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
        times = high - low  # one hash may stand at several places of the benchmark
        at, first = np.repeat(at, times), np.repeat(low, times)
        place = places[first + np.arange(len(first)) - np.repeat(np.cumsum(times) - times, times)]
        item = np.searchsorted(block.offsets, place, side="right") - 1
        text = np.searchsorted(offsets, at, side="right") - 1
        found.append(np.column_stack([text, item, at - (place - block.offsets[item])]))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)


def find_passages(block: BenchmarkBlock, texts: pa.Array) -> list[list[dict]]:
    """Per text its passages: item, first word in the text, words compared, words that agree."""
    out: list[list[dict]] = []
    for part in text_slices(texts):
        codes, offsets, folded = _clean_words(part)
        known = pc.fill_null(pc.add(pc.index_in(folded, block.vocab), 1), 0).to_numpy(zero_copy_only=False)
        words = known[codes].astype(np.int64)
        matches: list[dict[int, dict]] = [{} for _ in range(len(part))]
        for text, item, shift in _parallels(block, words, offsets).tolist():
            own = block.words[block.offsets[item]:block.offsets[item + 1]]
            start, stop = max(shift, offsets[text]), min(shift + len(own), offsets[text + 1])
            window = min(WINDOW, len(own))
            if stop - start < window:
                continue
            same = np.concatenate([[0], np.cumsum(words[start:stop] == own[start - shift:stop - shift])])
            best = same[window:] - same[:-window]
            old = matches[text].get(item)
            if best.max() >= AGREEMENT * window and (old is None or old["same"] < best.max()):
                matches[text][item] = {"item_id": block.items[item].as_py(), "start": int(start - offsets[text] + best.argmax()),
                                       "words": window, "same": int(best.max())}
        out += [list(m.values()) for m in matches]
    return out


def _passages(block: BenchmarkBlock, text: Column, item_type: str) -> Column:
    kind = pa.list_(pa.struct([("item_id", block.items.type), ("start", pa.int32()), ("words", pa.int32()), ("same", pa.int32())]))

    @F.arrow_udf(MATCH_TYPE.format(item=item_type))
    def passages(texts: pa.Array) -> pa.Array:
        return pa.array(find_passages(block, texts), kind)

    return passages(text)


def passage_columns(benchmark: DataFrame, text: Column, block_items: int = BLOCK_ITEMS) -> Iterator[Column]:
    """For each block of the benchmark (item_id, text) a column with its passages in ``text``."""
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    blocks = max(1, -(-items.count() // block_items))
    for i in range(blocks):
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i
        yield _passages(index_benchmark(items.filter(part).toArrow()), text, dict(items.dtypes)["item_id"])


def contaminated(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and benchmark item found in it."""
    found = [docs.select("doc_id", F.explode(column).alias("m")).select("doc_id", "m.*")
             for column in passage_columns(benchmark, F.col("text"), block_items)]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    for column in passage_columns(benchmark, F.col("text"), block_items):
        docs = docs.filter(F.size(column) == 0)
    return docs


def benchmark_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contaminated(read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark"))
