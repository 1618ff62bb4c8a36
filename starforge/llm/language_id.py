"""Identifying the language of a text with character language models.

Each language gets an interpolated Kneser-Ney model of the characters within words, learned
from a bounded sample of its documents. All languages share one sorted array of n-gram codes
per order, with a column of values for each language. A text is given the language whose
model has the lowest cross-entropy per character; a logistic regression on how far the next
language is behind turns this into a probability of being right, and texts under a chosen
probability can be rejected.

A text that is null or has no letter is ``und`` with score 0. Ties go to the language first
in order of name. Training rows without a language or without text are ignored; if none is
left, every text is ``und``. Repeated rows get the same answer, and an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.logistic import fit_logistic, predict_logistic
from starforge.llm.sampling import drawn
from starforge.llm.words import split_words, sums_by_text, text_slices
from starforge.sources.tables import read_source

UNKNOWN = "und"
ORDER = 4
ALPHABET = 254  # characters told apart; rarer ones count as one
DOCUMENTS_PER_LANGUAGE = 2_000  # about, for learning


class LanguageModels(NamedTuple):
    languages: list[str]
    letters: np.ndarray          # character -> its number
    grams: list[np.ndarray]      # per order, sorted codes of the n-grams seen in any language
    shares: list[np.ndarray]     # per order, n-gram, language: discounted relative frequency
    leftover: list[np.ndarray]   # per order, n-gram, language: weight left to the lower order after this context
    calibration: np.ndarray


def _characters(vocab: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all characters of the words, each word between two blanks; each one's place
    in its word; and where each word begins."""
    lengths = pc.utf8_length(vocab).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    text = " " + "  ".join(vocab.to_pylist()) + " "
    codes = letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return codes, np.arange(len(codes)) - np.repeat(starts[:-1], lengths), starts


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The code of the n-gram that ends at each character (8 bits a character)."""
    out = codes.copy()
    for back in range(1, order):
        out[back:] |= codes[:-back] << np.uint64(8 * back)
    return out


def _train(words: dict[str, tuple[pa.Array, np.ndarray]], letters: np.ndarray, order: int) -> LanguageModels:
    """Kneser-Ney: the highest order counts n-grams, lower orders the characters seen before them."""
    languages = sorted(words)
    counted: list[list[tuple[np.ndarray, np.ndarray]]] = []
    for language in languages:
        vocab, times = words[language]
        codes, place, starts = _characters(vocab, letters)
        weight = np.repeat(times, np.diff(starts))
        inside = place >= order - 1
        top, at = np.unique(_grams(codes, order)[inside], return_inverse=True)
        levels = [(top, np.bincount(at, weights=weight[inside]))]
        for n in range(order - 1, 0, -1):
            # n-grams by how many characters stand before them; at a word's start nothing varies, so counts stay
            longer = levels[0][0] & np.uint64((1 << 8 * n) - 1)
            edge = place == n - 1
            first, count = np.unique(_grams(codes, n)[edge & (place > 0)], return_inverse=True)
            keys = np.concatenate([longer, first])
            values = np.concatenate([np.ones(len(longer)), np.bincount(count, weights=weight[edge & (place > 0)], minlength=len(first))])
            keys, at = np.unique(keys, return_inverse=True)
            levels.insert(0, (keys, np.bincount(at, weights=values)))
        counted.append(levels)
    grams, shares, leftover = [], [], []
    for n in range(order):
        keys = np.unique(np.concatenate([levels[n][0] for levels in counted]))
        share = np.zeros((len(keys), len(languages)), np.float32)
        for i, levels in enumerate(counted):
            own, count = levels[n]
            discount = (count == 1).sum() / max(1, (count == 1).sum() + 2 * (count == 2).sum()) or 0.5
            contexts, at = np.unique(own >> np.uint64(8), return_inverse=True)
            total = np.bincount(at, weights=count)
            share[np.searchsorted(keys, own), i] = np.maximum(count - discount, 0) / total[at]
            left = discount * np.bincount(at, weights=np.minimum(count, 1)) / total
            if n:
                rows = np.searchsorted(grams[n - 1], contexts)
                known = (rows < len(grams[n - 1])) & (grams[n - 1][np.minimum(rows, len(grams[n - 1]) - 1)] == contexts)
                leftover[n - 1][rows[known], i] = left[known]
            else:
                share[:, i] += np.float32(left[0] / ALPHABET)
        grams.append(keys)
        shares.append(share)
        leftover.append(np.ones_like(share))
    return LanguageModels(languages, letters, grams, shares, leftover, np.zeros(3))


def word_entropies(models: LanguageModels, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per word and language the negative log probability of its characters; per word their number."""
    if not len(vocab):
        return np.zeros((0, len(models.languages))), np.zeros(0, np.int64)
    codes, place, starts = _characters(vocab, models.letters)
    chance = np.full((len(codes), len(models.languages)), 1e-7, np.float32)
    before = None
    for n, keys in enumerate(models.grams):
        grams = _grams(codes, n + 1)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        known = (keys[at] == grams) & (place >= n)
        if n == 0:
            chance[known] = models.shares[0][at[known]]
        else:
            reach = np.flatnonzero(np.concatenate([[False], before[1][:-1]]) & (place >= n))
            chance[reach] *= models.leftover[n - 1][before[0][reach - 1]]
            chance[known] += models.shares[n][at[known]]
        before = at, known
    chance = -np.log(np.maximum(chance, 1e-12))
    chance[place == 0] = 0  # the blank before a word is given
    return np.add.reduceat(chance, starts[:-1], axis=0), np.diff(starts) - 1


def text_entropies(models: LanguageModels, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: cross-entropy per character in each language, number of characters, whether it has a letter."""
    rows = []
    for part in text_slices(texts):
        words = split_words(pc.utf8_lower(part), lower=False)
        by_word, length = word_entropies(models, words.vocab)
        letter = pc.match_substring_regex(words.vocab, r"\p{L}").to_numpy(zero_copy_only=False)
        characters = sums_by_text(length[words.codes], words.offsets)
        rows.append(np.column_stack([characters, sums_by_text(letter[words.codes], words.offsets)]
                                    + [sums_by_text(by_word[words.codes, i], words.offsets) / np.maximum(characters, 1)
                                       for i in range(len(models.languages))]))
    table = np.concatenate(rows) if rows else np.zeros((0, 2 + len(models.languages)))
    return table[:, 2:], table[:, 0], table[:, 1] > 0


def _evidence(entropies: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """How far the second language is behind, per character and over the text."""
    ranked = np.sort(entropies, axis=1)
    margin = ranked[:, 1] - ranked[:, 0] if entropies.shape[1] > 1 else np.ones(len(entropies))
    return np.column_stack([margin, np.log1p(margin * characters)])


def predict_languages(models: LanguageModels, texts: pa.Array, reject_below: float = 0.0) -> pa.StructArray:
    if not models.languages:
        return pa.StructArray.from_arrays([pa.repeat(UNKNOWN, len(texts)), pa.repeat(0.0, len(texts))], ["lang_pred", "score"])
    entropies, characters, has_letter = text_entropies(models, texts)
    best = np.array([*models.languages, UNKNOWN], object)[np.where(has_letter, entropies.argmin(axis=1), len(models.languages))] if len(
        entropies) else np.zeros(0, object)
    score = np.where(has_letter, predict_logistic(models.calibration, _evidence(entropies, characters)), 0.0)
    best[score < reject_below] = UNKNOWN
    return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score)], ["lang_pred", "score"])


def identify_language(models: LanguageModels, text: Column, reject_below: float = 0.0) -> Column:
    """A struct column (lang_pred, score) for any DataFrame."""
    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        return predict_languages(models, texts, reject_below)

    return language(text)


def train_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE, order: int = ORDER) -> LanguageModels:
    """Learn from ``docs`` (doc_id, text, lang), about ``per_language`` documents of each language."""
    docs = docs.filter(F.col("lang").isNotNull() & (F.trim("text") != ""))
    sizes = dict(map(tuple, docs.groupBy("lang").count().collect()))
    if not sizes:
        return LanguageModels([], np.zeros(0, np.uint8), [], [], [], np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    sample = docs.filter(drawn("doc_id", share[F.col("lang")]))
    counts = sample.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).filter("word <> ''").groupBy(
        "lang", "word").count().toArrow()  # bounded by the sample
    text = "".join(counts["word"].to_pylist())
    letters = np.full(0x110000, 255, np.uint8)  # 255: any rarer character
    characters, n = np.unique(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), return_counts=True)
    common = characters[np.argsort(-n, kind="stable")][:ALPHABET - 1]
    letters[common] = np.arange(1, len(common) + 1)
    letters[32] = 0
    words = {}
    for lang in sorted(sizes):
        own = counts.filter(pc.equal(counts["lang"], lang))
        if own.num_rows:
            words[lang] = own["word"].combine_chunks(), own["count"].to_numpy().astype(float)
    models = _train(words, letters, order)

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        entropies, characters, _ = text_entropies(models, texts)
        return pa.array(np.column_stack([entropies.argmin(axis=1), _evidence(entropies, characters)]).tolist(), pa.list_(pa.float64()))

    # Single lines of the sample, so that short texts are calibrated as well.
    lines = sample.select("lang", F.explode(F.array(F.col("text"), F.get(F.split("text", "[\n.]"), F.lit(0)))).alias("text"))
    known = lines.filter(F.length("text") > 0).select("lang", evidence(F.col("text")).alias("e")).collect()
    found = np.array([r["e"] for r in known])
    right = np.array([models.languages[int(r["e"][0])] == r["lang"] for r in known], float)
    return models._replace(calibration=fit_logistic(found[:, 1:], right, ridge=0.1))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, after learning from all but a held-out third."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = train_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(models, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")
