"""Finding licence notices in documents, paragraph by paragraph, and naming their family.

A softmax regression on word pairs and single words tells licence families apart. It learns
from the notices below, with words left out and ordinary words put in, and from a bounded
sample of the corpus's own paragraphs as the class of everything else. The least score for a
family is set so that next to none of the sample's other half would pass. Each prediction is
then confirmed by comparing the paragraph with the family's notices.

Null and empty texts have no notices, and neither has an empty table. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.sampling import drawn
from starforge.llm.words import record_slices, split_words
from starforge.sources.tables import read_source

# Notices by which well-known licences are declared, by family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License. See LICENSE in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "Released under the GNU GPL version 2.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. CC0 1.0",
    ],
    "all rights reserved": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
}
UNKNOWN = "unknown"
PUNCTUATION = ".,;:!?()[]{}\"'`“”„«»‘’"
VARIANTS = 60          # altered copies of each notice to learn from
PARAGRAPH_SAMPLE = 6_000  # other paragraphs, at most about; half to learn from, half to set the least score
FALSE_ALARMS = 0.001
CONFIRMED = 0.6        # share of a notice's word pairs that the paragraph must hold


class LicenseModel(NamedTuple):
    families: list[str]      # the last is UNKNOWN
    words: pa.Array
    features: np.ndarray     # sorted codes of single words and pairs
    weights: np.ndarray      # feature, family; the last row is the intercept
    least: float
    notices: list[list[np.ndarray]]  # per family, the word pairs of each notice


def _tokens(words: pa.Array, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 1 of the words that the notices have, 0 for others."""
    split = split_words(paragraphs)
    known = pc.fill_null(pc.add(pc.index_in(pc.utf8_trim(split.vocab, characters=PUNCTUATION), words), 1), 0)
    return known.to_numpy(zero_copy_only=False).astype(np.int64)[split.codes], split.offsets


def _codes(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(paragraph, code) of known single words, and of pairs of neighbours both known."""
    paragraph = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    known = tokens > 0
    pair = known[:-1] & known[1:] & (paragraph[:-1] == paragraph[1:])
    return paragraph[known], tokens[known], paragraph[:-1][pair], (tokens[:-1][pair] << 20) | tokens[1:][pair]


def _matrix(model_features: np.ndarray, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (paragraph, feature) of all paragraphs."""
    one, word, two, pair = _codes(tokens, offsets)
    rows, codes = np.concatenate([one, two]), np.concatenate([word, pair])
    at = np.minimum(np.searchsorted(model_features, codes), len(model_features) - 1)
    found = model_features[at] == codes
    cells = np.unique(rows[found] * len(model_features) + at[found])
    return cells // len(model_features), cells % len(model_features)


def _probabilities(weights: np.ndarray, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    scores = np.column_stack([np.bincount(rows, weights=w[features], minlength=n) for w in weights[:-1].T]) + weights[-1]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train_licenses(paragraphs: list[str], steps: int = 200) -> LicenseModel:
    """``paragraphs``: a sample of the corpus; those that repeat a notice are not learned as unknown."""
    notices = [(i, n) for i, family in enumerate(NOTICES.values()) for n in family]
    texts = pa.array([n for _, n in notices])
    split = split_words(texts)
    words = pc.utf8_trim(split.vocab, characters=PUNCTUATION).unique()
    tokens, offsets = _tokens(words, texts)
    features = np.unique(np.concatenate(_codes(tokens, offsets)[1::2]))
    own: list[list[np.ndarray]] = [[] for _ in NOTICES]
    for (family, _), a, b in zip(notices, offsets[:-1], offsets[1:]):
        own[family].append(np.unique((tokens[a:max(b - 1, a)] << 20) | tokens[a + 1:b]))
    model = LicenseModel([*NOTICES, UNKNOWN], words, features, np.zeros((len(features) + 1, len(NOTICES) + 1)), 0.5, own)
    others = [p for p, s in zip(paragraphs, _best_match(model, pa.array(paragraphs, pa.string()))[0]) if s < CONFIRMED]
    random = np.random.default_rng(0)
    filler = [w for p in others[:200] for w in p.split()] or ["and"]
    examples, labels = [], []
    for family, notice in notices:
        for i in range(VARIANTS):
            kept = [w for w in notice.split() if i == 0 or random.random() > 0.1]
            place = random.integers(0, 2) * len(kept)
            kept[place:place] = random.choice(filler, random.integers(0, 12)).tolist() if i % 2 else []
            examples.append(" ".join(kept))
            labels.append(family)
    learn = others[::2]
    table = pa.array(examples + learn + [""])
    labels = np.array(labels + [len(NOTICES)] * (len(learn) + 1))
    rows, columns = _matrix(features, *_tokens(words, table))
    x = np.zeros((len(table), len(features) + 1), np.float32)
    x[rows, columns] = 1
    x[:, -1] = 1
    target, weights = np.eye(len(NOTICES) + 1, dtype=np.float32)[labels], model.weights.astype(np.float32)
    share = (1 / np.bincount(labels)[labels] / len(set(labels)))[:, None].astype(np.float32)  # every family counts alike
    for _ in range(steps):
        p = x @ weights
        p = np.exp(p - p.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weights += 5 * (x.T @ ((target - p) * share)) - 1e-4 * weights
    model = model._replace(weights=weights.astype(float))
    check = pa.array(others[1::2] or [""])
    passed = 1 - _probabilities(model.weights, *_matrix(features, *_tokens(words, check)), len(check))[:, -1]
    return model._replace(least=float(max(0.5, np.quantile(passed, 1 - FALSE_ALARMS))))


def _best_match(model: LicenseModel, paragraphs: pa.Array, family: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Per paragraph the largest share of a notice's word pairs that it holds, of any or the given family."""
    tokens, offsets = _tokens(model.words, paragraphs)
    best = np.zeros(len(paragraphs))
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        pairs = np.unique((tokens[a:max(b - 1, a)] << 20) | tokens[a + 1:b])
        groups = model.notices if family is None else [model.notices[family[i]]]
        best[i] = max(np.isin(n, pairs, assume_unique=True).mean() for group in groups for n in group)
    return best, offsets


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row per licence notice in ``docs`` (doc_id, text): doc_id, paragraph (its line, from 0),
    family, score, similarity to the family's notices, and whether that confirms it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in record_slices(batch, "text"):
                lists = pc.split_pattern(pc.fill_null(rows.column("text"), ""), "\n")
                lines = lists.flatten().dictionary_encode()
                tokens, offsets = _tokens(model.words, lines.dictionary)
                # No pair of neighbouring words in common with any notice: nothing to score.
                _, _, where, pair = _codes(tokens, offsets)
                some = np.unique(where[np.isin(pair, model.features)])
                candidates = lines.dictionary.take(pa.array(some))
                if not len(some):
                    continue
                chance = _probabilities(model.weights, *_matrix(model.features, *_tokens(model.words, candidates)), len(some))
                family = chance[:, :-1].argmax(axis=1)
                found = (chance.argmax(axis=1) < chance.shape[1] - 1) & (1 - chance[:, -1] >= model.least)
                similarity = _best_match(model, candidates.filter(pa.array(found)), family[found])[0]
                place = np.full(len(lines.dictionary), -1)
                place[some[found]] = np.arange(found.sum())
                hit = place[lines.indices.to_numpy()]
                at = np.flatnonzero(hit >= 0)
                starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                doc = np.searchsorted(starts, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), pa.array((at - starts[doc]).astype(np.int32)),
                     pa.array(np.array(model.families, object)[family[found][hit[at]]], pa.string()),
                     pa.array((1 - chance[found, -1])[hit[at]]), pa.array(similarity[hit[at]]), pa.array(similarity[hit[at]] >= CONFIRMED)],
                    ["doc_id", "paragraph", "family", "score", "similarity", "confirmed"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, paragraph int, family string, score double, similarity double, confirmed boolean")


def sample_paragraphs(docs: DataFrame, most: int = PARAGRAPH_SAMPLE) -> list[str]:
    """About ``most`` paragraphs at most, one each of documents drawn by hash, cut to 1,000 characters."""
    some = docs.filter(drawn("doc_id", F.lit(min(1.0, most / max(1, docs.count())))))
    lines = F.split("text", "\n")
    one = F.get(lines, F.pmod(F.xxhash64("text"), F.size(lines)).cast("int"))
    return [r[0] for r in some.select(F.substring(one, 1, 1_000)).collect() if r[0] and r[0].strip()]


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs, train_licenses(sample_paragraphs(docs)))
