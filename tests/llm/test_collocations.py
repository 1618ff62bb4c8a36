"""Phrase counts and scores against a plain computation, over small invented texts."""

import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import collocations as phrases

WORDS = ["the", "of", "river", "bank", "Été", "x1", "new", "york", "city", "a-b"]


def plainly(docs, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, own in counts.items():
        found, often = [], {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        for p, a in often.items():
            if any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(6)
    share = np.array([9, 6, 3, 3, 2, 2, 3, 3, 2, 1]) / 34
    out = []
    for i in range(250):
        words = list(random.choice(WORDS, 40, p=share))
        words[5:5] = ["New", "York", "City"] * (i % 3)
        text = "".join(w + random.choice([" ", " ", " ", " ", "\t", "  ", ", ", ".\n", " ! "]) for w in words)
        out.append((text, ["en", "fr", None][i % 3]))
    return out + [(None, "en"), ("", "de"), (" \n. ", "de"), ("one", None), ("of the " * 3_000, "en")]


@pytest.mark.parametrize("budget", [1_000_000, 600, 40])
def test_collocations_equal_a_plain_computation(spark, texts, budget):
    """With a small budget, prefixes of two words and more divide the suffixes."""
    docs = spark.createDataFrame([(t, lang, 1, 2) for t, lang in texts], "text string, lang string, rank int, f int").repartition(3)
    got = phrases.collocations(docs, min_count=12, top=60, budget=budget)
    assert sorted(tuple(r) for r in got.collect()) == plainly(texts, 12, 60)


def test_groups_keep_their_budget_and_divide_what_is_too_large():
    groups = phrases.Groups(8)
    assert groups.add({0: 5, 1: 6, 2: 30, 3: 4, 5: 9}, 10, last=False)
    assert groups.levels[0][2] == -1
    held = Counter()
    for slot, load in {0: 5, 1: 6, 3: 4, 5: 9}.items():
        held[int(groups.levels[0][slot])] += load
    assert max(held.values()) <= 10
    assert not groups.add({2: 30}, 10, last=True)


def test_empty_tables_and_texts_without_phrases(spark):
    docs = spark.createDataFrame([("word", "en"), (None, None)], "text string, lang string")
    assert phrases.collocations(docs).count() == 0 and phrases.collocations(docs.limit(0)).count() == 0
