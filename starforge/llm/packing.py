"""Packing tokenized documents into training sequences of a fixed length, best-two-fit.

Only lengths matter for a packing, and there are no more of them than a sequence has tokens.
So Spark counts the pieces of each length, the driver plans over these counts (a few
thousand numbers, however many documents), and Spark numbers the pieces of each length to
give every piece its place in the plan.

A sequence is filled greedily with the longest pieces that still fit. Then its smallest piece
is taken out again if two others that are not packed yet fill the larger gap more tightly.
One filling is repeated for as many sequences as the counts allow.

A null or empty text is an empty document: one end token. A document longer than a sequence
is cut into full sequences and a rest.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.storage import saved
from starforge.llm.words import record_slices, split_words
from starforge.operators.keys import with_dense_ids
from starforge.sources.tables import read_source

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
JOINED_WORDS = 200


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
    return tokenizer, ends


def tokenize_words(vocab: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each word, one after the other, and where each word's ids begin. Words of letters
    only are joined by blanks and told apart by their word-end tokens, which halves the time."""
    tokenizer, ends = _tokenizer(path)
    plain = pc.match_substring_regex(vocab, r"^\p{L}+$").to_numpy(zero_copy_only=False)
    words = np.array(vocab.to_pylist(), dtype=object)
    letters, others = words[plain], words[~plain]
    joined = tokenizer.encode_batch_fast([" ".join(letters[i:i + JOINED_WORDS]) for i in range(0, len(letters), JOINED_WORDS)],
                                         add_special_tokens=False)
    flat = np.concatenate([np.array(x.ids, np.uint32) for x in joined]) if joined else np.zeros(0, np.uint32)
    stops = np.flatnonzero(ends[flat]) + 1
    if len(stops) != len(letters):  # a letter that the tokenizer's rules split or drop
        return _one_by_one(words, tokenizer)
    rest, rest_starts = _one_by_one(others, tokenizer)
    starts = np.concatenate([[0], stops]).astype(np.int64)
    lengths = np.zeros(len(words), np.int64)
    lengths[plain], lengths[~plain] = np.diff(starts), np.diff(rest_starts)
    begins = np.zeros(len(words), np.int64)
    begins[plain], begins[~plain] = starts[:-1], rest_starts[:-1] + len(flat)
    return _gather(np.concatenate([flat, rest]), begins, lengths)


def _one_by_one(words: np.ndarray, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    ids = [x.ids for x in tokenizer.encode_batch_fast(list(words), add_special_tokens=False)]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    return np.fromiter((i for x in ids for i in x), np.uint32, count=starts[-1]), starts


def _gather(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``values[begin:begin + length]`` one after the other, and their bounds."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], lengths)], bounds


def _pieces(path: str, end_token: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in record_slices(batch, "text"):
                words = split_words(rows.column("text"), lower=False)
                # The tokenizer ignores case; special tokens' own spelling does not.
                special = pc.match_substring(words.vocab, "<|")
                folded = pc.if_else(special, words.vocab, pc.ascii_lower(words.vocab)).dictionary_encode()
                ids, starts = tokenize_words(folded.dictionary, path)
                codes = folded.indices.to_numpy()[words.codes]
                tokens, bounds = _gather(ids, starts[codes], np.diff(starts)[codes])
                bounds = bounds[words.offsets]
                out = []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    document = np.append(tokens[a:b], np.uint32(end_token)).astype("<u4")
                    for piece, start in enumerate(range(0, len(document), most)):
                        part = document[start:start + most]
                        out.append((i, piece, start, len(part), crc32(part.tobytes())))
                at, piece, start, length, digest = np.array(out, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(at)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(digest)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_token: int = END_TOKEN, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece of at most ``most`` tokens: doc_id, piece, start, length and the crc32 of its ids."""
    return docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer, end_token, most),
        f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings (pieces of each length, number of sequences filled so) that use up ``counts``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    fillings = []
    while left.any():
        filling: Counter[int] = Counter()
        gap = capacity
        while gap and len(fits := np.flatnonzero(left[:gap + 1])):
            length = int(fits[-1])
            n = min(gap // length, int(left[length]))
            filling[length] += n
            left[length] -= n
            gap -= n * length
        smallest = min(filling)
        if gap and (pair := _tighter_pair(left, smallest, gap)):
            filling[smallest] -= 1
            left[smallest] += 1
            for length in pair:
                filling[length] += 1
                left[length] -= 1
        filling = +filling
        times = 1 + min(int(left[length]) // n for length, n in filling.items())
        for length, n in filling.items():
            left[length] -= n * (times - 1)
        fillings.append((dict(filling), times))
    return fillings


def _tighter_pair(left: np.ndarray, smallest: int, gap: int) -> tuple[int, int] | None:
    """Two unpacked lengths that fill ``smallest + gap`` best, if they beat ``smallest`` alone."""
    room = smallest + gap
    lengths = np.flatnonzero(left[:room])
    if not len(lengths):
        return None
    at = np.searchsorted(lengths, room - lengths, side="right") - 1  # the longest partner of each
    alone = (at >= 0) & (lengths[at] == lengths) & (left[lengths] < 2)
    at = np.where(alone, at - 1, at)
    sums = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(sums.argmax())
    return (int(lengths[best]), int(lengths[at[best]])) if sums[best] > smallest else None


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (saved, with ``length``) plus sequence_id and offset, the piece's place there."""
    counts = {int(k): int(n) for k, n in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    first_place = dict(zip(sorted(counts), np.concatenate([[0], np.cumsum([counts[k] for k in sorted(counts)])]).tolist()))
    used: Counter[int] = Counter()
    stretches, sequence = [], 0
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for length, n in filling.items():
            stretches.append((first_place[length] + used[length], sequence, offset, length, n))
            used[length] += n * times
            offset += n * length
        sequence += times
    # From each place on: first sequence, offset there, length, pieces of it in one sequence.
    plan = np.array(sorted(stretches), np.int64).reshape(-1, 5)

    def place_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            first, sequence, offset, length, n = plan[np.searchsorted(plan[:, 0], place, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(sequence + (place - first) // n), pa.array(offset + (place - first) % n * length)],
                batch.schema.names[:-1] + ["sequence_id", "offset"])

    ordered = with_dense_ids(pieces.withColumn("_row", F.monotonically_increasing_id()), "place",
                             [F.col("length"), F.col("_row")], start=0).select(*pieces.columns, "place")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ordered.mapInArrow(place_pieces, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_token: int = END_TOKEN, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) with the tokenizer file and pack them."""
    return pack_pieces(saved(tokenized_pieces(docs, tokenizer, end_token, capacity), "pieces"), capacity)


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 4096 tokens."""
    docs = read_source(spark, folder, "documents")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
