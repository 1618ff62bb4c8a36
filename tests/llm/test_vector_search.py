"""Nearest neighbours against brute force, on small invented vectors."""

import numpy as np
import pytest

from starforge.llm import vector_search as search

SCHEMA = "vec_id long, embedding array<double>, score string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in vectors], SCHEMA)


def brute_force(vectors, queries, k):
    usable = [(i, np.array(v, float)) for i, v in vectors]
    out = {}
    for i, v in queries:
        near = sorted((-float((np.array(v, float) * x).sum()), j) for j, x in usable if j != i)[:k]
        out[i] = [(j, -score) for score, j in near]
    return out


def result(df):
    lists = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        lists.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(lists[r.query_id])
    return lists


def test_small_whole_numbers_with_ties_and_copies(spark):
    """With few distinct vectors, one of them very frequent, every leaf can be opened: results are exact."""
    random = np.random.default_rng(3)
    vectors = [(i, random.integers(-2, 3, 4)) for i in range(300)] + [(1_000 + i, [1, 2, 0, 1]) for i in range(150)]
    vectors = [(i, v) for i, v in vectors if np.any(v)]
    queries = [(i, v) for i, v in vectors if i % 20 == 0]
    got = result(search.nearest_neighbours(table(spark, vectors), table(spark, queries), k=7, recall=1.0))
    want = brute_force(vectors, queries, 7)
    assert got.keys() == want.keys()
    assert np.mean([g == w for g, w in zip((got[i] for i in want), want.values())]) == 1


def test_recall_and_scores_of_many_vectors_of_all_lengths(spark):
    random = np.random.default_rng(4)
    x = random.standard_normal((6_000, 16)) * random.uniform(0.1, 3, (6_000, 1))
    vectors = list(enumerate(x))
    queries = vectors[::20]
    got = result(search.nearest_neighbours(table(spark, vectors), table(spark, queries)))
    want = brute_force(vectors, queries, 20)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.93
    assert all(score == pytest.approx(float(x[q] @ x[i]), abs=1e-12) for q in got for i, score in got[q])


def test_a_tree_opens_fewer_leaves_where_vectors_form_groups():
    random = np.random.default_rng(5)
    centres = random.standard_normal((40, 24)) * 3
    x = (centres[:, None] + 0.1 * random.standard_normal((40, 100, 24))).reshape(-1, 24)
    tree = search.Tree(x, float(np.linalg.norm(x, axis=1).max()))
    leaves, opened = tree.leaf_of(x), tree.leaves_for(x[:200], 12)
    nearest = np.argsort(-(x[:200] @ x.T), axis=1)[:, :20]
    share = np.mean([leaves[j] in opened[i] for i in range(200) for j in nearest[i]])
    assert share > 0.9 and len(set(leaves)) > 60


def test_blocks_hold_all_leaves_within_their_size():
    sizes = {5: 10, 7: 90, 9: 350, 11: 5, 12: 95, 13: 1}
    blocks = search._blocks(sizes, 100)
    load = {}
    for leaf, size in sizes.items():
        for block in blocks[leaf]:
            load[block] = load.get(block, 0) + size / len(blocks[leaf])
    assert set(blocks) == set(sizes) and max(load.values()) <= 100


def test_odd_rows(spark):
    """Unusable vectors take no part; shorter ones count as filled up with zeros; repeated rows count once."""
    rows = [(0, [1, 0]), (1, [2, 0]), (1, [2, 0]), (2, None), (3, []), (4, [0, 0]), (5, [1, None]), (6, [1, float("nan")]), (7, [3]),
            (8, [0, 5]), (None, [9, 9]), (9, [-1, float("inf")])]
    docs = table(spark, rows)
    got = result(search.nearest_neighbours(docs, docs, k=5))
    assert got == {0: [(7, 3.0), (1, 2.0), (8, 0.0)], 1: [(7, 6.0), (0, 2.0), (8, 0.0)], 7: [(1, 6.0), (0, 3.0), (8, 0.0)],
                   8: [(0, 0.0), (1, 0.0), (7, 0.0)]}
    for empty in (docs.limit(0), docs.filter("vec_id = 2")):
        assert search.nearest_neighbours(empty, empty).count() == 0
    assert result(search.nearest_neighbours(docs.filter("vec_id = 0"), docs.filter("vec_id = 0"))) == {}
