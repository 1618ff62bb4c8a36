"""The probability of a text under a subword language model, over all ways to split its words.

The model draws the pieces of an existing subword vocabulary one by one; a word may come
about through many sequences of pieces, and its probability is the sum over all of them,
computed in log space from left to right along the word's lattice. Piece probabilities
start from the order of the vocabulary and are re-estimated on the training words by
expectation-maximization.

A word seen in training can also be drawn as one piece, as often as it was seen. And texts are
of several kinds, such as languages, that prefer different words: each kind has word counts of
its own, which fall back on those of all texts and these on the lattice. A text's probability
is summed over the kinds. They are learned from the common words of all training texts; only
where this search begins comes from a bounded sample.

Documents are split into words once, in chunks of bounded size that keep each distinct word
once. Only these words are shuffled: Spark counts them over the whole corpus, scores each a
single time, and brings the results back to their chunks. Next to the model's score every
document gets a baseline, the probability of its words by smoothed word counts.

A null text counts as empty: it has just its end. Characters beyond the vocabulary get a
small fixed probability each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.storage import saved
from starforge.llm.words import Words, record_slices, split_words, sums_by_text
from starforge.sources.tables import read_source

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
ROUNDS = 3
CHUNK_BYTES = 8 << 20
WORDS_AT_ONCE = 50_000
KINDS = 8
KIND_WORDS = 2_000  # common words that tell the kinds apart
STARTS = 8
KIND_SAMPLE = 4_000  # texts, at most about, that the kinds begin with
KIND_ROUNDS = 5      # over all texts
RARE = 50_000
CHUNKS_PER_FILE = 8
END = " "            # no word has a blank
RARE_CHARACTER = -np.log(150_000)  # each of the characters that Unicode assigns, alike
MULTIPLIER = np.uint64(0x100000001B3)
SLOT_BITS = 17


class PieceModel(NamedTuple):
    hashes: list[np.ndarray]   # per length from 1, sorted
    places: list[np.ndarray]   # per length, each hash's place in ``log_chance``
    slots: list[np.ndarray]    # per length, true where some hash falls: most stretches of words are no pieces
    log_chance: np.ndarray     # of every piece, then a rare character, then the end of a text


def read_vocabulary(path: str) -> list[str]:
    """The pieces in their order, without control and byte pieces."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def initial_model(vocabulary: list[str]) -> PieceModel:
    """Chances fall with the place in the vocabulary, which lists common pieces first."""
    by_length: dict[int, list[tuple[int, int]]] = {}
    for i, piece in enumerate(vocabulary):
        code = np.uint64(0)
        with np.errstate(over="ignore"):
            for c in piece:
                code = code * MULTIPLIER + np.uint64(ord(c))
        by_length.setdefault(len(piece), []).append((int(code), i))
    tables = [np.array(sorted(by_length.get(n, [])), dtype=object).reshape(-1, 2) for n in range(1, max(by_length, default=0) + 1)]
    chance = 1 / np.arange(10, len(vocabulary) + 12)
    chance[-2:] = 1e-4
    hashes = [t[:, 0].astype(np.uint64) for t in tables]
    slots = [np.zeros(1 << SLOT_BITS, bool) for _ in hashes]
    for taken, codes in zip(slots, hashes):
        taken[_slot(codes)] = True
    return PieceModel(hashes, [t[:, 1].astype(np.int64) for t in tables], slots, np.log(chance / chance.sum()))


def _by_length(vocab: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together, each with the sign of a word's start: their places and characters."""
    lengths = pc.utf8_length(vocab).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    codes = np.frombuffer("".join(vocab.take(pa.array(order)).to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    start = at = 0
    for n, times in zip(*np.unique(lengths, return_counts=True)):
        letters = codes[at:at + n * times].reshape(times, n)
        yield order[start:start + times], np.column_stack([np.full(times, ord(WORD_START), np.uint32), letters]).astype(np.uint64)
        start, at = start + times, at + n * times


Arcs = dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]


def _lattice(model: PieceModel, letters: np.ndarray) -> Arcs:
    """For every stretch (start, length) that is a piece in some word: these words, and their pieces."""
    n = letters.shape[1]
    arcs, codes = {}, np.zeros_like(letters.T)  # one row per start, one column per word
    for length, (hashes, places, slots) in enumerate(zip(model.hashes, model.places, model.slots), 1):
        if length > n:
            break
        codes = codes[:n - length + 1] * MULTIPLIER + letters.T[length - 1:]
        start, word = np.nonzero(slots[_slot(codes)] if length > 1 else np.ones(codes.shape, bool))
        if len(hashes):
            wanted = codes[start, word]
            at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            piece = np.where(hashes[at] == wanted, places[at], -1)
        else:
            piece = np.full(len(start), -1)
        if length == 1:  # a character that is no piece by itself can always be spelled
            piece[piece < 0] = len(model.log_chance) - 2
        real = piece >= 0
        start, word, piece = start[real], word[real], piece[real]
        bounds = np.searchsorted(start, np.arange(n - length + 2))
        for first, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if b > a:
                arcs[first, length] = word[a:b], piece[a:b]
    return arcs


def _chances(model: PieceModel, pieces: np.ndarray) -> np.ndarray:
    return model.log_chance[pieces] + np.where(pieces == len(model.log_chance) - 2, RARE_CHARACTER, 0)


def _forward(model: PieceModel, arcs: Arcs, words: int, n: int) -> np.ndarray:
    """Log probability of each word's beginning up to every place, over all ways to split it."""
    reach = np.full((n + 1, words), -np.inf)
    reach[0] = 0
    for (start, length), (at, pieces) in sorted(arcs.items()):
        reach[start + length, at] = np.logaddexp(reach[start + length, at], reach[start, at] + _chances(model, pieces))
    return reach


def word_log_chances(model: PieceModel, vocab: pa.Array) -> np.ndarray:
    """Natural log of each word's marginal probability."""
    out = np.zeros(len(vocab))
    for at, letters in _by_length(vocab):
        out[at] = _forward(model, _lattice(model, letters), *letters.shape)[-1]
    return out


def expected_pieces(model: PieceModel, vocab: pa.Array, times: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``times``."""
    total = np.zeros(len(model.log_chance))
    for at, letters in _by_length(vocab):
        arcs = _lattice(model, letters)
        words, n = letters.shape
        before = _forward(model, arcs, words, n)
        after = np.full((n + 1, words), -np.inf)
        after[n] = 0
        used, expected = [], []
        for (start, length), (word, pieces) in sorted(arcs.items(), reverse=True):
            chance = _chances(model, pieces) + after[start + length, word]
            after[start, word] = np.logaddexp(after[start, word], chance)
            used.append(pieces)
            expected.append(np.exp(before[start, word] + chance - before[n, word]) * times[at[word]])
        total += np.bincount(np.concatenate(used), weights=np.concatenate(expected), minlength=len(total))
    return total


class Kinds(NamedTuple):
    vocab: pa.Array          # common words
    log_chance: np.ndarray   # kind, word (the last for all other words)

    def of(self, words: Words) -> np.ndarray:
        """The likeliest kind of each text."""
        return np.concatenate([np.zeros(0, np.int64), *((n @ self.log_chance.T).argmax(axis=1) for n in _common_counts(words, self.vocab))])


def _common_counts(words: Words, vocab: pa.Array, at_once: int = 1_000) -> Iterator[np.ndarray]:
    """How often each text has every word of ``vocab``, and any other, for some texts at a time."""
    width = len(vocab) + 1
    place = pc.fill_null(pc.index_in(words.vocab, vocab), len(vocab)).to_numpy(zero_copy_only=False).astype(np.int64)
    for start in range(0, len(words.offsets) - 1, at_once):
        ends = words.offsets[start:start + at_once + 1]
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        cells = text * width + place[words.codes[ends[0]:ends[-1]]]
        yield np.bincount(cells, minlength=(len(ends) - 1) * width).reshape(-1, width).astype(np.float32)


def _unpacked(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, Words]]:
    """The number, the learned texts and the words of each chunk."""
    for batch in chunks:
        for i in range(batch.num_rows):
            chunk, learned, lengths, codes, words = (batch.column(c)[i] for c in ("chunk", "learned", "lengths", "codes", "words"))
            offsets = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())]).astype(np.int64)
            codes = np.frombuffer(zstandard.decompress(codes.as_py()), np.int32)
            yield chunk.as_py(), learned.values.to_numpy(zero_copy_only=False).astype(bool), Words(offsets, codes, words.values)


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.1) / (counts + 0.1).sum(axis=-1, keepdims=True))


def common_words(chunks: DataFrame, most: int = KIND_WORDS) -> pa.Array:
    """The commonest words of all learned texts. A chunk leaves out words that are rare in it, one in ``RARE`` or fewer."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learned, words in _unpacked(batches):
            times = np.bincount(words.codes[np.repeat(learned, np.diff(words.offsets))], minlength=len(words.vocab))
            common = np.flatnonzero(times * RARE > times.sum())
            yield pa.RecordBatch.from_arrays([words.vocab.take(pa.array(common)), pa.array(times[common])], ["word", "n"])

    counted = chunks.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.orderBy(F.desc("n"), "word").limit(most).toArrow()["word"].combine_chunks()


def first_kinds(docs: DataFrame, vocab: pa.Array, kinds: int = KINDS, sample: int = KIND_SAMPLE) -> Kinds:
    """Kinds to begin with, from at most about ``sample`` texts."""
    share = int(min(1.0, sample / max(1, docs.count())) * 1_000_000)
    drawn = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in _common_counts(split_words(batch.column(0)), vocab):
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in counts], pa.binary())], ["n"])

    rows = drawn.select("text").mapInArrow(count, "n binary").toArrow()["n"].to_pylist()
    if not rows:
        return Kinds(vocab, np.zeros((1, len(vocab) + 1), np.float32))
    counts = np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1)
    random = np.random.default_rng(0)
    best = -np.inf, np.zeros((1, counts.shape[1]))
    for _ in range(STARTS):  # from random texts; the start that ends up explaining these texts best counts
        models = _log_shares(counts[random.choice(len(counts), kinds)] + 10 * counts.mean(axis=0))
        for _ in range(15):
            fit = counts @ models.T
            kind = fit.argmax(axis=1)
            models = _log_shares(np.array([counts[kind == k].sum(axis=0) for k in range(kinds)]))
        best = max(best, (fit.max(axis=1).sum(), models), key=lambda x: x[0])
    return Kinds(vocab, best[1].astype(np.float32))


def fit_kinds(kinds: Kinds, chunks: DataFrame, rounds: int = KIND_ROUNDS) -> Kinds:
    """Learn the kinds from all learned texts: each text goes to its likeliest kind, whose word counts are then taken anew."""
    for _ in range(rounds):
        def assign(batches: Iterator[pa.RecordBatch], kinds: Kinds = kinds) -> Iterator[pa.RecordBatch]:
            total = np.zeros(kinds.log_chance.shape)
            for _, learned, words in _unpacked(batches):
                start = 0
                for counts in _common_counts(words, kinds.vocab):
                    kind = (counts @ kinds.log_chance.T).argmax(axis=1)
                    member = (kind == np.arange(len(total))[:, None]) & learned[start:start + len(counts)]
                    total += member.astype(np.float32) @ counts
                    start += len(counts)
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.reshape(-1)[cells])], ["cell", "n"])

        counts = np.zeros(kinds.log_chance.size)
        for cell, n in chunks.mapInArrow(assign, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect():
            counts[cell] = n  # one row per kind and common word
        kinds = kinds._replace(log_chance=_log_shares(counts.reshape(kinds.log_chance.shape)).astype(np.float32))
    return kinds


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk: its texts as codes of its distinct words."""
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    for batch in batches:
        for rows in record_slices(batch, "text", CHUNK_BYTES):
            words = split_words(rows.column("text"))
            yield pa.RecordBatch.from_arrays(
                [one(rows.column("doc_id")), one(rows.column("learned")), one(pa.array(np.diff(words.offsets))),
                 pa.array([zstandard.compress(words.codes.astype(np.int32).tobytes(), 1)], pa.binary()), one(words.vocab)],
                ["doc_ids", "learned", "lengths", "codes", "words"])


def _counts_by_kind(kinds: Kinds):
    """For every distinct word of a chunk, how often it occurs in learned texts of each kind. Their ends count as the word ``END``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(kinds.log_chance)
        for _, learned, words in _unpacked(batches):
            kind = kinds.of(words)
            cells = words.codes.astype(np.int64) * many + np.repeat(kind, np.diff(words.offsets))
            times = np.bincount(cells[np.repeat(learned, np.diff(words.offsets))], minlength=len(words.vocab) * many).reshape(-1, many)
            times = np.vstack([times, np.bincount(kind[learned], minlength=many)])
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([words.vocab, pa.array([END], words.vocab.type)]), *map(pa.array, times.T.copy())],
                                             ["word", *(f"k{k}" for k in range(many))])
    return run


def _large(batches: Iterator[pa.RecordBatch], rows: int = WORDS_AT_ONCE) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def fit_pieces(model: PieceModel, words: DataFrame, texts: int, rounds: int = ROUNDS) -> PieceModel:
    """Re-estimate the piece chances on all of ``words`` (word, times) and the ends of ``texts`` texts."""
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: PieceModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(model.log_chance))
            for table in _large(batches):
                total += expected_pieces(model, table["word"].combine_chunks(), table["times"].to_numpy())
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        counts = np.full(len(model.log_chance), 1e-2)  # pieces never used keep a little
        for piece, n in words.filter("times > 0").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
            counts[piece] += n  # no more rows than the vocabulary has pieces
        counts[-1] += texts
        model = model._replace(log_chance=np.log(counts / counts.sum()))
    return model


def score_texts(docs: DataFrame, learned: Column, vocabulary: str, rounds: int = ROUNDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), learning from the rows where ``learned`` holds: doc_id, learned,
    n_tokens (words and one end), n_known, train_tokens, base_score and score (log10 probabilities)."""
    id_type = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    chunks = saved(docs.mapInArrow(
        _chunks, f"doc_ids array<{id_type}>, learned array<boolean>, lengths array<long>, codes binary, words array<string>").withColumn(
            "chunk", F.monotonically_increasing_id()), "chunks", rows_per_file=CHUNKS_PER_FILE)
    kinds = fit_kinds(first_kinds(docs.filter("learned"), common_words(chunks)), chunks)
    many = range(len(kinds.log_chance))
    by_kind = [f"k{k}" for k in many]
    counted = saved(chunks.mapInArrow(_counts_by_kind(kinds), "word string, " + ", ".join(f"{k} long" for k in by_kind)).groupBy("word").agg(
        *[F.sum(k).alias(k) for k in by_kind]).withColumn("times", sum((F.col(k) for k in by_kind), F.lit(0))), "words")
    texts = np.array(counted.filter(F.col("word") == END).select(*by_kind).first() or np.zeros(len(many)), float)
    words = counted.filter(F.col("word") != END)
    sizes = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ["times", *by_kind]],
                      *[F.count(F.when(F.col(c) > 0, 1)) for c in ["times", *by_kind]]).first()
    totals, distinct = np.array(sizes[:len(many) + 1], float), np.array(sizes[len(many) + 1:], float)
    model = fit_pieces(initial_model(read_vocabulary(vocabulary)), words, int(texts.sum()), rounds)

    def log_chances(times: np.ndarray, lattice: np.ndarray) -> np.ndarray:
        """Per word and kind: its counts there, backed by all counts, backed by the lattice. What the
        backing weighs is the number of distinct words seen, as often as a new one came up."""
        total, types = totals + np.concatenate([[texts.sum()], texts]), distinct + 1
        with np.errstate(divide="ignore"):  # a count of 0 adds nothing
            general = np.logaddexp(np.log(times.sum(axis=1)), np.log(types[0]) + lattice) - np.log(total[0] + types[0])
            return np.logaddexp(np.log(times), np.log(types[1:]) + general[:, None]) - np.log(total[1:] + types[1:])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _large(batches):
            lattice = word_log_chances(model, table["word"].combine_chunks())
            yield from table.drop_columns("times").append_column("lattice", pa.array(lattice.astype(np.float32))).combine_chunks().to_batches()

    # The counts go back to the chunks, rather than the chances by kind: most are 0 and take hardly any room.
    scored = saved(words.mapInArrow(score, "word string, " + ", ".join(f"{k} long" for k in by_kind) + ", lattice float"), "scored_words")
    returned = chunks.select(F.col("chunk").alias("of"), F.posexplode("words").alias("place", "word")).join(scored, "word").drop("word")
    total, ends = int(totals[0] + texts.sum()), int(texts.sum())
    smooth = np.log10(total + 0.5 * (distinct[0] + (ends > 0) + 1))
    end_chances = log_chances(texts[None, :], model.log_chance[-1:])[0]
    kind_chances = np.log((texts + 1) / (texts + 1).sum())

    def combine(chunk: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["place"].to_numpy())
        counts = np.column_stack([found[k].to_numpy() for k in by_kind])[order]
        times, chances = counts.sum(axis=1), log_chances(counts, found["lattice"].to_numpy()[order])
        codes = np.frombuffer(zstandard.decompress(chunk["codes"][0].as_py()), np.int32)
        lengths = chunk["lengths"].combine_chunks().flatten().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        whole = np.column_stack([sums_by_text(chances[codes, k], offsets) for k in many]) + end_chances + kind_chances
        return pa.table({
            "doc_id": chunk["doc_ids"].combine_chunks().flatten(), "learned": chunk["learned"].combine_chunks().flatten(),
            "n_tokens": pa.array(lengths + 1),
            "n_known": pa.array((sums_by_text((times > 0)[codes], offsets) + (ends > 0)).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(lengths), total, np.int64)),
            "base_score": pa.array(sums_by_text((np.log10(times + 0.5) - smooth)[codes], offsets) + np.log10(ends + 0.5) - smooth),
            "score": pa.array(np.logaddexp.reduce(whole, axis=1) / np.log(10)),
        })

    return chunks.select("chunk", "doc_ids", "learned", "lengths", "codes").groupBy("chunk").cogroup(returned.groupBy("of")).applyInArrow(
        combine, f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, after learning from all but a held-out fifth."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return score_texts(docs, learned, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
