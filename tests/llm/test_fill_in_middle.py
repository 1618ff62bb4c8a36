"""Fill-in-middle texts against a plain computation, over small invented documents."""

import hashlib
import re

import pytest

from starforge.llm import fill_in_middle as fim

LONG = "Wörter, und noch mehr: 12 " * 3_000 + "x" * 60_000  # several pieces, the last unit longer than one
TEXTS = ["one two", "", None, "a", "ab <P> cd", "é ü\nß 日本語 x", LONG, "tab\tand\r\nlines", "z" * 50, "....", "👍🏽 ok"]


def plainly(doc_id, text):
    """The expected row and output, with Python's own expressions."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (doc_id, n, "plain", None, None), text
    if h[3] % 100 < 20:
        return (doc_id, n, "spm", len(prefix), len(middle)), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return (doc_id, n, "psm", len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", 1) for i in range(44)] + [(3, TEXTS[3], "x", 1)] * 2 + [(3, "other", "x", 1), (None, "no id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, place int").repartition(5)


def test_outputs_equal_a_plain_computation_and_lead_back_to_the_text(docs):
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    want = [(*row, sha(output), sha(r.text)) for r in docs.collect() for row, output in [plainly(r.doc_id, r.text)]]
    got = [tuple(r) for r in fim.checked_outputs(fim.output_pieces(docs)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_whole_outputs_and_pieces(docs):
    want = [(r.doc_id, row[2], output) for r in docs.collect() for row, output in [plainly(r.doc_id, r.text)]]
    assert sorted((tuple(r) for r in fim.fill_in_middle(docs).collect()), key=repr) == sorted(want, key=repr)
    letters = [len(p.piece) for p in fim.output_pieces(docs).collect() if b"x" * 60_000 not in p.piece]
    assert max(letters) <= fim.PIECE_BYTES + 100


def test_a_changed_output_does_not_lead_back(docs):
    """The restored text depends on the output alone: other bytes there give another digest."""
    pieces = fim.output_pieces(docs.filter("doc_id = 6"))
    whole = fim.checked_outputs(pieces).first()
    broken = fim.checked_outputs(pieces.selectExpr("doc_id", "text_id", "place", "IF(place = 2, X'41', piece) AS piece",
                                                   *pieces.columns[4:])).first()
    assert broken.restored_sha256 != whole.restored_sha256 and broken.output_sha256 != whole.output_sha256


def test_an_empty_table_gives_an_empty_result(docs):
    assert fim.checked_outputs(fim.output_pieces(docs.limit(0))).count() == 0 and fim.fill_in_middle(docs.limit(0)).count() == 0
