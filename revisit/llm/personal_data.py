"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Exact patterns find the usual spellings.  Between their matches, the span model of
``span_model`` looks for spellings that patterns miss, such as ``jo (at) example.org``
or a phone number without a country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.llm.span_model import KINDS, MOST_CHARS, SpanModel, fitted_model, passes_luhn
from revisit.sources.tables import read_table

# Log odds by which an entity of the model must beat plain text.
CAUTION = 1.5

Span = tuple[str, int, int]
_FIELDS = ("kind", "start", "end")
_SPANS = "array<struct<kind: string, start: int, end: int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# An address from its @ on; the part before it is read backwards, so that long words cost nothing.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What every entity of the model contains: an "at", many digits close together, or two colons.
_HINT = re.compile(r"@|[(\[]\s?[aA][tT]\s?[)\]]|[0-9](?:[^A-Za-z0-9]{0,3}[0-9]){6}|[0-9A-Fa-f]?:[0-9A-Fa-f]{0,4}:")


def _place(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _count_digits(text: str) -> int:
    return sum(text.count(d) for d in "0123456789")


def pattern_spans(text: str) -> list[Span]:
    """``kind, start, end`` of all pattern matches, sorted by start and kind; kinds may overlap."""
    found, end = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append(("email", start, end))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match.groups()]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if 14 <= _count_digits(match[0]) <= 19 and passes_luhn(match[0].replace(" ", "").replace("-", "")):
            found.append(("card", *match.span()))
    found += [("phone", *match.span()) for match in _PHONE.finditer(text) if 10 <= _count_digits(match[0]) <= 15]
    return sorted(found, key=_place)


def _within_reach(text: str, low: int, high: int) -> Iterator[tuple[int, int]]:
    """The parts of ``text[low:high]`` that an entity around some hint can reach."""
    start, end = low, low
    for hint in _HINT.finditer(text, low, high):
        first = max(low, hint.start() - MOST_CHARS)
        if first > end:
            if end > start:
                yield start, end
            start = first
        end = min(high, hint.end() + MOST_CHARS)
    if end > start:
        yield start, end


def all_spans(text: str, patterns: list[Span], model: SpanModel, caution: float) -> list[Span]:
    """The spans in ``patterns`` and what the model finds between them, in the same order."""
    found, free = list(patterns), 0
    for _, start, end in [*patterns, ("", len(text), len(text))]:
        for low, high in _within_reach(text, free, max(free, start)):
            found += model.find(text, low, high, caution)
        free = max(free, end)
    return sorted(found, key=_place)


def personal_data(docs: DataFrame, caution: float = CAUTION) -> DataFrame:
    """``doc_id, patterns, spans``: personal data in every whole text.

    ``patterns`` holds the pattern matches, ``spans`` these and the model's, each as
    ``kind, start, end`` (code points, end exclusive) by start, then kind.  Spans of
    the model overlap no other.  A null text is empty, repeated rows are each
    returned, and other columns of ``docs`` dropped.
    """
    model = fitted_model()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value.as_py() or "" for value in batch["text"]]
            patterns = [pattern_spans(text) for text in texts]
            spans = [all_spans(text, known, model, caution) for text, known in zip(texts, patterns)]
            columns = [pa.array([[dict(zip(_FIELDS, s)) for s in found] for found in lists], kind) for lists in (patterns, spans)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "patterns", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, patterns {_SPANS}, spans {_SPANS}")


def masked_texts(docs: DataFrame, caution: float = CAUTION) -> DataFrame:
    """``doc_id, text`` with every span replaced by its kind, as in ``<email>``; spans that overlap become one."""
    model = fitted_model()

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for value in batch["text"]:
                text, parts, free = value.as_py() or "", [], 0
                for kind, start, end in all_spans(text, pattern_spans(text), model, caution):
                    if start >= free:
                        parts += [text[free:start], f"<{kind}>"]
                    free = max(free, end)
                made.append("".join([*parts, text[free:]]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(made, pa.string())], names=["doc_id", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mask, "doc_id long, text string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data.

    Returns ``doc_id``, the number of pattern matches of each kind, a hash of these
    matches, and all spans with the model's, as ``kind:start:end`` joined by commas.
    """
    found = personal_data(read_table(spark, data_dir, "documents"))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def matches(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(matches, KINDS), F.sha2(listed("patterns"), 256).alias("base_sha256"), listed("spans").alias("spans"))
