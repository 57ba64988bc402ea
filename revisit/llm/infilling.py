"""Fill-in-the-middle examples: a document's middle moves behind its end, to be learned from both sides.

A text is a row of units, each an ASCII word or any other single character.  Two
cuts drawn from a hash of the document's id part it into prefix, middle and
suffix.  Pieces of some thousand units then travel by themselves, keyed by document
and place in the output; one shuffle with a sort inside each partition puts them
in order, and a reader streams them, so no task ever holds more of a partition
than one piece.  Sorting the same partition again by place in the original text
restores the document without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Order of the marked parts in the output, by form, and their order in the original text.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORIGINAL = (PREFIX, MIDDLE, SUFFIX)

# Units in a piece, and characters after which a task hands on what it has made.
PIECE_UNITS = 16_384
BATCH_CHARS = 4_000_000

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("copy", pa.binary()), ("place", pa.int32()), ("form", pa.string()), ("n", pa.int64()), ("piece", pa.string())]
)
_MOVED = pa.schema([*_PIECES, ("part", pa.int32()), ("output_sha256", pa.string())])
_PIECES_SQL = "doc_id long, copy binary, place int, form string, n long, piece string"
_KEY = ("doc_id", "copy")


def unit_starts(text: str) -> np.ndarray:
    """Where each unit of ``text`` starts, and the text's length at the end."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = ((codes | 32) - np.uint32(97)) < 26
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.append(np.flatnonzero(~inside), len(codes))


def cuts(doc_id: int | None, units: int, seed: str, plain: int, spm: int) -> tuple[str, int, int]:
    """Form, end of the prefix and end of the middle (in units) that the id's hash draws."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (units + 1), b % (units + 1)))
    form = "plain" if units == 0 or c % 100 >= 100 - plain else "spm" if d % 100 < spm else "psm"
    return form, low, high


def _split(text: str, starts: np.ndarray, start: int, end: int, size: int) -> Iterator[str]:
    for unit in range(start, end, size):
        yield text[starts[unit] : starts[min(unit + size, end)]]


def output_pieces(doc_id: int | None, text: str, seed: str, plain: int, spm: int, size: int) -> tuple[str, int, list[str]]:
    """Form, number of units, and the transformed text in pieces; a marked part starts a piece."""
    starts = unit_starts(text)
    units = len(starts) - 1
    form, low, high = cuts(doc_id, units, seed, plain, spm)
    if form == "plain" or any(mark in text for mark in ORIGINAL):
        return "plain", units, list(_split(text, starts, 0, units, size)) or [""]
    bounds = dict(zip(ORIGINAL, ((0, low), (low, high), (high, units))))
    pieces = []
    for mark in FORMS[form]:
        first, *rest = _split(text, starts, *bounds[mark], size) if bounds[mark][0] < bounds[mark][1] else [""]
        pieces += [mark + first, *rest]
    return form, units, pieces


def _batches(rows: Iterator[tuple], schema: pa.Schema, piece: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``rows``, each with a bounded number of characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[piece] or "") + 100
        if size >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 256).columns))


def infilling_pieces(
    docs: DataFrame, seed: str = "1", plain: int = 10, spm: int = 20, piece_units: int = PIECE_UNITS
) -> DataFrame:
    """``doc_id, copy, place, form, n, piece``: every transformed document in pieces.

    Each partition holds whole documents, sorted by ``doc_id, copy, place``, so
    that joining a document's pieces in order gives its output.  ``n`` is the
    number of units.  ``plain`` percent of the texts stay as they are, and so do
    empty ones and those that contain a mark; ``spm`` percent of the others put
    the suffix first.

    A null text is empty.  Rows that share an id are told apart by ``copy``, a hash
    of the text; equal rows give equal pieces, each as often as the row occurs.
    Columns of ``docs`` other than ``doc_id`` and ``text`` are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc, text in _rows(batches):
                text = text or ""
                form, units, pieces = output_pieces(doc, text, seed, plain, spm, piece_units)
                copy = hashlib.blake2b(text.encode(), digest_size=16).digest()
                for place, piece in enumerate(pieces):
                    yield doc, copy, place, form, units, piece

        yield from _batches(rows(), _PIECES, 5)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, _PIECES_SQL)
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "place")


def infilled_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id, form, text``: the output of ``infilling_pieces`` joined to whole texts, one row per document."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.string())])

        def rows():
            for (doc, _), form, _, copies, parts in _documents(_rows(batches)):
                text = "".join(piece for _, piece in parts)
                yield from [(doc, form, text)] * copies()

        yield from _batches(rows(), schema, 2)

    return pieces.mapInArrow(join, "doc_id long, form string, text string")


def _documents(rows: Iterator[tuple]):
    """``key, form, n, copies, pieces`` of each document in sorted rows.

    ``pieces`` gives (place, piece) once however many equal rows there are, and
    must be read to its end; then ``copies()`` is the number of those rows.
    """
    row = next(rows, None)
    while row is not None:
        key, form, units = row[:2], row[3], row[4]
        state = {"row": row, "copies": 0}

        def pieces(key=key, state=state):
            last = None
            while state["row"] is not None and state["row"][:2] == key:
                place, piece = state["row"][2], state["row"][5]
                state["copies"] += place == 0
                if place != last:
                    yield place, piece
                last, state["row"] = place, next(rows, None)

        yield key, form, units, lambda state=state: state["copies"], pieces()
        row = state["row"]


def _taken_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each output as it streams by and name the original part that every piece belongs to.

    A row without a piece follows each document, with the number of equal rows as its place.
    """

    def rows():
        for (doc, copy), form, units, copies, parts in _documents(_rows(batches)):
            digest, part = hashlib.sha256(), 0
            for place, piece in parts:
                digest.update(piece.encode())
                if form != "plain" and piece[:3] in ORIGINAL:
                    part, piece = ORIGINAL.index(piece[:3]), piece[3:]
                yield doc, copy, place, form, units, piece, part, None
            yield doc, copy, copies(), form, units, None, len(ORIGINAL), digest.hexdigest()

    yield from _batches(rows(), _MOVED, 5)


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the pieces again in their original order, and describe each document."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
        + [("output_sha256", pa.string()), ("restored_sha256", pa.string())]
    )

    def rows():
        digest, sizes = hashlib.sha256(), [0, 0, 0]
        for doc, _, place, form, units, piece, part, output in _rows(batches):
            if output is None:
                digest.update(piece.encode())
                sizes[part] += len(piece)
                continue
            cut = (None, None) if form == "plain" else sizes[:2]
            yield from [(doc, units, form, *cut, output, digest.hexdigest())] * place
            digest, sizes = hashlib.sha256(), [0, 0, 0]

    yield from _batches(rows(), schema, 5)


def infilling_digests(pieces: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256`` of stored or fresh pieces.

    ``restored_sha256`` is the hash of the text that the output alone gives back;
    the sizes are in code points and null for plain documents.
    """
    moved = pieces.mapInArrow(_taken_apart, f"{_PIECES_SQL}, part int, output_sha256 string")
    return moved.sortWithinPartitions(*_KEY, "part", "place").mapInArrow(
        _restored,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string",
    )


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle example and check that it can be turned back."""
    return infilling_digests(infilling_pieces(read_table(spark, data_dir, "documents")))
