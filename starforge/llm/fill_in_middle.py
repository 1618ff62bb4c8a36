"""Fill-in-middle texts: a document is cut into prefix, middle and suffix, and the middle moves to the end.

A unit is a run of A-Z and a-z, or any other single character. Two numbers drawn from the document's
id choose the cuts between units. The output is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (form
``psm``), or, for every fifth document, ``<S>`` suffix ``<P>`` prefix ``<M>`` middle (``spm``). A tenth of
the documents, and all that are empty or hold one of the markers, stay as they are (``plain``).

No task holds more of a text than the row that brings it. Sections leave that row in pieces of whole
units, keyed by document and place in the output. Partitioned by document and sorted within partitions,
the pieces pass by in output order: they are written out, or added to a running digest. For the way back,
the markers that pass by say which section a piece belongs to; the pieces are sorted once more, within
their partition, into the order of the text.

A null text counts as empty, a null id as an empty one. Equal rows are assembled once and returned as often
as they occur; rows that share an id but not a text are documents of their own. A very long text only has
more pieces. An empty table gives an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.llm.words import record_slices
from starforge.sources.tables import read_source

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # of the sections in the text
PLAIN_PERCENT = 10
SPM_PERCENT = 20  # of the documents that are not plain
PIECE_BYTES = 1 << 14
# The columns from ``copies`` on stand with a document's first piece only.
PIECE = "text_id long, place long, piece binary, copies int, n long, form string, prefix_chars long, middle_chars long"


def _unit_starts(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where units begin in UTF-8 bytes; ``ends`` are those of the texts."""
    letter = ((raw | 32) - np.uint8(97)) < 26
    first = (raw & 0xC0) != 0x80  # the other bytes continue a character
    goes_on = np.zeros(len(raw), bool)
    goes_on[1:] = letter[1:] & letter[:-1]
    goes_on[ends[ends < len(raw)]] = False
    return np.flatnonzero(first & ~goes_on)


def _draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four numbers of 32 bits that depend on nothing but the id and the seed."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def _characters(text: bytes) -> int:
    return len(text) - int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))


def _sections(text: bytes, starts: np.ndarray, doc_id: int | None, seed: int) -> tuple[tuple, list[tuple[bytes, int, int]]]:
    """The document's head without copies, and its sections in output order: marker, first and last byte."""
    n = len(starts)
    first, second, plain, order = _draws(doc_id, seed)
    if not n or any(m in text for m in PLACES) or plain % 100 >= 100 - PLAIN_PERCENT:
        return (n, "plain", None, None), [(b"", 0, len(text))]
    a, b = sorted(int(starts[k]) if k < n else len(text) for k in (first % (n + 1), second % (n + 1)))
    form = "spm" if order % 100 < SPM_PERCENT else "psm"
    spans = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(text))}
    return (n, form, _characters(text[:a]), _characters(text[a:b])), [(m, *spans[m]) for m in ORDERS[form]]


def _map(df: DataFrame, rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], columns: str) -> DataFrame:
    """``df`` with each partition replaced by ``rows_of`` it: doc_id and ``columns``, in batches of about 16 MB."""
    kind = StructType.fromDDL(f"doc_id {df.schema['doc_id'].dataType.simpleString()}, {columns}")
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows_of(batches):
            held.append(row)
            size += 100 + sum(len(value) for value in row if isinstance(value, (bytes, str)))
            if size > 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
    return df.mapInArrow(run, kind)


def _cut(seed: int):
    """The pieces of each document's output, each of whole units."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part in (p for batch in batches for p in record_slices(batch, "text")):
            texts = [t.encode() if t else b"" for t in part.column("text").to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            units = _unit_starts(np.frombuffer(b"".join(texts), np.uint8), ends)
            bounds = np.searchsorted(units, np.concatenate([[0], ends]))
            for i, (doc_id, text) in enumerate(zip(part.column("doc_id").to_pylist(), texts)):
                starts = units[bounds[i]:bounds[i + 1]] - (ends[i] - len(text))
                head, sections = _sections(text, starts, doc_id, seed)
                text_id, place = xxhash.xxh3_64_intdigest(text) - (1 << 63), 0
                for marker, a, b in sections:
                    wanted = np.searchsorted(starts, np.arange(a + PIECE_BYTES, b, PIECE_BYTES))
                    cuts = [a, *dict.fromkeys(int(starts[k]) for k in wanted if k < len(starts) and starts[k] < b), b]
                    for x, y in zip(cuts[:-1], cuts[1:]):
                        yield doc_id, text_id, place, (marker if x == a else b"") + text[x:y], *((None,) * 5 if place else (1, *head))
                        place += 1
    return run


def output_pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The output of ``docs`` (doc_id, text) in pieces: all pieces of a document lie in one partition, in
    their order (``place``), the first with the document's form and lengths. Joined, they are the output."""
    return _map(docs.select("doc_id", "text"), _cut(seed), PIECE).repartition("doc_id", "text_id").sortWithinPartitions(
        "doc_id", "text_id", "place")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[int, bytes, tuple]]]]:
    """Each document's key with its pieces (place, piece, head), read as they come. Equal rows have
    equal pieces, which come together: one is passed on, and the head counts them."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    row = next(rows, None)

    def pieces(key: tuple) -> Iterator[tuple[int, bytes, tuple]]:
        nonlocal row
        while row is not None and row[:2] == key:
            one, copies = row, 0
            while row is not None and row[:3] == one[:3]:
                copies, row = copies + (row[4] or 0), next(rows, None)
            yield one[2], one[3], (copies, *one[5:])

    while row is not None:
        yield row[:2], pieces(row[:2])


def _back_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each output's pieces, without markers, at their place in the text, and its digest at place -1."""
    for key, pieces in _documents(batches):
        digest, head, section = hashlib.sha256(), None, 0
        for place, piece, own in pieces:
            digest.update(piece)
            head = head or own
            if head[2] != "plain" and piece[:3] in PLACES:
                section, piece = PLACES[piece[:3]], piece[3:]
            yield *key, (section << 40) + place, piece, *(None,) * 5
        yield *key, -1, digest.digest(), *head


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row per document, with the digests of its output and of the text put together again."""
    for key, pieces in _documents(batches):
        _, output, (copies, *head) = next(pieces)
        digest = hashlib.sha256()
        for _, piece, _ in pieces:
            digest.update(piece)
        for _ in range(copies):
            yield key[0], *head, output.hex(), digest.hexdigest()


def checked_outputs(pieces: DataFrame) -> DataFrame:
    """For each document of ``output_pieces``: doc_id, n (units), form, prefix_chars, middle_chars, the digest of
    the output, and that of the text rebuilt from nothing but the output and its form."""
    # A document stays in its partition, so that sorting there is enough: its text is shuffled only once.
    in_text_order = _map(pieces, _back_in_place, PIECE).sortWithinPartitions("doc_id", "text_id", "place")
    return _map(in_text_order, _restored, "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for key, pieces in _documents(batches):
        _, piece, (copies, _, form, *_) = next(pieces)
        output = (piece + b"".join(p for _, p, _ in pieces)).decode()
        for _ in range(copies):
            yield key[0], form, output


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, form, output) with each document's whole output as one text."""
    return _map(output_pieces(docs, seed), _joined, "form string, output string")


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-middle form of every document, with digests of the output and of the text restored from it."""
    return checked_outputs(output_pieces(read_source(spark, folder, "documents")))
