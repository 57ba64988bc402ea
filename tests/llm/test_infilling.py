"""Fill-in-the-middle examples against a plain version that works on whole texts; all texts are made up."""

from __future__ import annotations

import hashlib
import re

from revisit.llm.infilling import infilled_texts, infilling_digests, infilling_pieces

SCHEMA = "doc_id long, text string, form string, n string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def simple(doc_id, text):
    """Form, output, prefix and middle of one document, with every unit in a list."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha(f"1:{doc_id}")[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", text, None, None, len(units)
    p, m, s = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    return form, f"<P>{p}<S>{s}<M>{m}" if form == "psm" else f"<S>{s}<P>{p}<M>{m}", len(p), len(m), len(units)


def rows():
    words = "Ä tree, <b>42</b> Straße\n\tend 😀 K ſ don't "
    made = [(i, words * (i % 7) + "x" * i, None, "a") for i in range(120)]
    made += [(200, None, "f", None), (201, "", "f", None), (202, "has <M> inside", None, None), (203, "<P" * 9, None, None)]
    made += [(-5, "word " * 40_000, None, None), (204, "letters" * 30_000, None, None), (205, "é" * 50_000, None, None)]
    return made + [(3, "other text", None, None), (7, "twice", None, None), (7, "twice", None, None)]


def test_digests_match_the_plain_version(spark):
    found = infilling_digests(infilling_pieces(spark.createDataFrame(rows(), SCHEMA).repartition(5))).collect()
    expected = []
    for doc_id, text, *_ in rows():
        form, output, prefix, middle, units = simple(doc_id, text)
        expected.append((doc_id, units, form, prefix, middle, sha(output), sha(text or "")))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_small_pieces_give_the_same_texts(spark):
    docs = spark.createDataFrame([row for row in rows() if len(row[1] or "") < 5_000], SCHEMA)
    pieces = infilling_pieces(docs, piece_units=3)
    assert pieces.where("place > 50").count() > 0
    expected = sorted((doc_id, *simple(doc_id, text)[:2]) for doc_id, text, *_ in docs.collect())
    assert sorted(tuple(row) for row in infilled_texts(pieces).collect()) == expected


def test_no_documents_and_a_missing_id(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    assert infilling_digests(infilling_pieces(docs.limit(0))).count() == 0
    [row] = infilling_digests(infilling_pieces(spark.createDataFrame([(None, "a b", None, None)], SCHEMA))).collect()
    assert (row.doc_id, row.n, row.restored_sha256) == (None, 3, sha("a b"))
