"""Scoring texts for toxicity with a lexicon that also catches misspelled terms.

The lexicon joins a short list of common English insults with terms learned from labelled
documents: words, and word stems whose inflections share them, that stand in toxic documents
and hardly ever in others. The terms form a trie; walking it together with a Levenshtein
automaton gives one table of states that accepts every term and every word one edit away
(for terms of five letters or more). All distinct words of a batch run through that table
at once.

A hit inside quotation marks, or just after a word such as "called", is a mention and not
an attack; it counts separately. A logistic regression on the counts turns them into a
score between 0 and 1.

Null and empty texts have no hits and get the score of a text without any. Labels that are
null are ignored; without labels the common insults and fixed weights are used. Repeated rows get
the same score, and an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.logistic import fit_logistic, predict_logistic
from starforge.llm.sampling import drawn
from starforge.llm.storage import saved
from starforge.llm.words import split_words, text_slices
from starforge.sources.tables import read_source

# Common English insults, the part of the lexicon that needs no labels.
INSULTS = ("idiot", "moron", "stupid", "loser", "trash", "scum", "pathetic", "worthless", "disgusting", "clown", "imbecile")
MENTIONS = ("called", "said", "says", "word", "term", "quote", "quoted", "means", "wrote")
PUNCTUATION = ".,;:!?()[]{}\"'`“”„«»‘’*_-"
OPENING, CLOSING = r"^[\"“„«‘']", r"[\"”“»’'][.,;:!?)]*$"
WINDOW = 5  # words looked at on either side of a hit
EDIT_FROM = 5  # letters from which a term may be misspelled
MIN_STEM, MAX_STEM = 4, 12
LABELLED_SAMPLE = 30_000  # labelled documents, at most, that the lexicon and the weights are learned from
DEFAULT_WEIGHTS = np.array([-4.0, 6.0, 4.0, 0.5])


class TermAutomaton(NamedTuple):
    classes: np.ndarray   # character -> column of ``steps``; 0 ends a word, 1 is any other character
    steps: np.ndarray     # state, column -> state
    edits: np.ndarray     # state -> edits of the term that it accepts, or -1
    length: int           # characters that decide


def build_automaton(terms: list[str], stems: list[str]) -> TermAutomaton:
    """One deterministic table for all terms. A stem accepts any continuation, without edits."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, tuple[int, bool]] = {}
    for text, edits, is_stem in [(t, int(len(t) >= EDIT_FROM), False) for t in terms] + [(s, 0, True) for s in stems]:
        node = 0
        for c in text:
            if c not in children[node]:
                children.append({})
                children[node][c] = len(children) - 1
            node = children[node][c]
        old = ends.get(node, (0, False))
        ends[node] = (max(old[0], edits), old[1] or is_stem)

    def settled(places: dict[int, int]) -> frozenset[tuple[int, int]]:
        for node, e in list(places.items()):
            if e == 0:  # a letter of the term is missing in the word
                for child in children[node].values():
                    places.setdefault(child, 1)
        return frozenset(places.items())

    def step(state: frozenset[tuple[int, int]], c: str) -> frozenset[tuple[int, int]]:
        to: dict[int, int] = {}
        for node, e in state:
            if node in ends and ends[node][1] and e == 0:
                to[node] = 0
            if (child := children[node].get(c)) is not None:
                to[child] = min(e, to.get(child, e))
            if e == 0:  # an extra letter, or another one
                to.setdefault(node, 1)
                for child in children[node].values():
                    to.setdefault(child, 1)
        return settled(to)

    letters = sorted({c for t in [*terms, *stems] for c in t})
    classes = np.ones(0x110000, np.uint8)
    classes[0] = 0
    for i, c in enumerate(letters):
        classes[ord(c)] = i + 2
    start = settled({0: 0})
    numbers, queue, rows = {start: 0}, [start], []
    for state in queue:
        row = [numbers[state]]
        for c in ["", *letters]:
            after = step(state, c)
            if after not in numbers:
                numbers[after] = len(queue)
                queue.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepted = [min((e for node, e in state if node in ends and e <= ends[node][0]), default=-1) for state in queue]
    return TermAutomaton(classes, np.array(rows, np.int32), np.array(accepted, np.int8), max(map(len, [*terms, *stems]), default=0) + 2)


def word_edits(automaton: TermAutomaton, vocab: pa.Array) -> np.ndarray:
    """Per word the edits to the closest term (0 or 1), or -1."""
    starts = pc.utf8_slice_codeunits(vocab, 0, automaton.length).to_pylist()
    if not starts:
        return np.zeros(0, np.int8)
    letters = automaton.classes[np.array(starts, f"U{automaton.length}").view(np.uint32).reshape(len(starts), -1)]
    state = np.zeros(len(starts), np.int32)
    for column in letters.T:
        state = automaton.steps[state, column]
    return automaton.edits[state]


def hit_counts(automaton: TermAutomaton, texts: pa.Array) -> np.ndarray:
    """Per text: terms written exactly, terms misspelled, terms only mentioned."""
    out = []
    for part in text_slices(texts):
        words = split_words(part)
        edits = word_edits(automaton, pc.utf8_trim(words.vocab, characters=PUNCTUATION))
        hits = np.flatnonzero((edits >= 0)[words.codes])
        text = np.searchsorted(words.offsets, hits, side="right") - 1
        flags = {name: pc.match_substring_regex(words.vocab, pattern).to_numpy(zero_copy_only=False)
                 for name, pattern in (("opens", OPENING), ("closes", CLOSING))}
        flags["mentions"] = pc.is_in(pc.utf8_trim(words.vocab, characters=PUNCTUATION), pa.array(MENTIONS)).to_numpy(zero_copy_only=False)
        near = {name: np.zeros(len(hits), bool) for name in flags}
        for name, way in (("opens", -1), ("closes", 1), ("mentions", -1)):
            for d in range(WINDOW + 1):
                at = hits + way * d
                inside = (at >= words.offsets[text]) & (at < words.offsets[text + 1])
                near[name] |= inside & flags[name][words.codes[np.where(inside, at, hits)]]
        mentioned = near["opens"] & near["closes"] | near["mentions"]
        edit = edits[words.codes[hits]]
        counts = [np.bincount(text, weights=w, minlength=len(part)) for w in
                  (~mentioned & (edit == 0), ~mentioned & (edit == 1), mentioned)]
        out.append(np.column_stack(counts))
    return np.log1p(np.concatenate(out)) if out else np.zeros((0, 3))


class ToxicityModel(NamedTuple):
    automaton: TermAutomaton
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Toxicity between 0 and 1 as a column, for any DataFrame."""
        model = self

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(predict_logistic(model.weights, hit_counts(model.automaton, texts)))

        return toxicity(text)


def learn_terms(labelled: DataFrame, min_docs: int = 5, times: float = 30.0) -> tuple[list[str], list[str]]:
    """Words and stems at least ``times`` as frequent in toxic documents of ``labelled`` (text,
    toxic) as in others. A stem is taken at its longest form that keeps its documents."""
    words = labelled.select("toxic", F.explode(F.array_distinct(F.transform(
        F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(PUNCTUATION))))).alias("word"))
    counts = words.filter(F.length("word") >= MIN_STEM).groupBy("word").agg(
        F.sum(F.col("toxic")).alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    stems = counts.select("word", "toxic", "clean", F.explode(F.sequence(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(MAX_STEM)))).alias("n"))
    stems = stems.groupBy(F.substring("word", F.lit(1), F.col("n")).alias("stem")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
        F.sum(F.when(F.length("word") == F.col("n"), F.col("toxic")).otherwise(0)).alias("whole"))
    share = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not share[0] or not share[1]:
        return [], []
    odds = ((F.col("toxic") + 0.5) / share[0]) / ((F.col("clean") + 0.5) / share[1])
    # Bounded by the sample: each has min_docs toxic documents, which hold few such words.
    found = {r["stem"]: (r["toxic"], r["whole"]) for r in stems.filter((F.col("toxic") >= min_docs) & (odds >= times)).collect()}
    longest = {}
    for stem, (n, _) in found.items():
        longer = max((found[s][0] for s in found if len(s) == len(stem) + 1 and s.startswith(stem)), default=0)
        longest[stem] = longer < 0.9 * n
    terms, chosen = [], []
    for stem in sorted(found, key=len):
        if longest[stem] and not any(stem.startswith(s) for s in chosen):
            n, whole = found[stem]
            (terms if whole >= 0.9 * n else chosen).append(stem)
    return terms, chosen


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) with a non-null ``labels.toxic``, at most about ``sample`` of them."""
    labels = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    share = min(1.0, sample / max(1, labels.count()))
    labels = F.broadcast(labels.filter(drawn("doc_id", F.lit(share))))  # at most about ``sample`` rows
    labelled = saved(docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic"), "labelled")
    terms, stems = learn_terms(labelled)
    automaton = build_automaton(sorted({*INSULTS, *terms}), stems)

    @F.arrow_udf("array<double>")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(hit_counts(automaton, texts).tolist(), pa.list_(pa.float64()))

    known = labelled.select("toxic", counts(F.col("text")).alias("hits")).collect()  # at most ``sample`` rows of three numbers
    toxic = np.array([r["toxic"] for r in known], float)
    if len(set(toxic)) < 2:
        return ToxicityModel(automaton, DEFAULT_WEIGHTS)
    return ToxicityModel(automaton, fit_logistic(np.array([r["hits"] for r in known]), toxic, ridge=0.1))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, after learning from the labelled ones outside a held-out fifth."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_source(spark, folder, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
