"""Token records: exact round trips against the tokenizer itself."""

from __future__ import annotations

import os
import struct
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from revisit.llm import token_records as tr

TEXTS = [
    "The quick, brown fox.", "", None, "ÀÉ naïve İstanbul ß ﬁn ΣΑΣ 12,5% don't we'll x!", "a\x1cb c\x1f d", "x" * 3000,
    "tab\tand nbsp wide\u0085next", "<|endoftext|> is text", "é combining ́ alone", "日本語 текст 😀!", "The quick, brown fox.",
    "word " * 20000, ". , .. ,, ?! a.b a., ..a",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], tr.TOKENIZER_FILE)


def test_records_hold_the_ids_of_whole_texts_in_order(spark, path, tmp_path):
    rows = [((7 * i) % 40 + (1 << 60), t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(3)
    tr.write_records(docs, str(tmp_path / "files"), path).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    found = tr.read_records(index.repartition(5), str(tmp_path / "files")).collect()
    ids = {r.doc_id: list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)) for r in found}
    assert ids == {d: plain.encode(t or "", add_special_tokens=False).ids + [2] for d, t, _ in rows}
    ordered = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.offset))]
    assert ordered == [None, *sorted(d for d in ids if d is not None)]


def test_damage_is_noticed():
    record = tr.frame(b"\x01\x00\x02\x00")
    assert tr.read_frame(record) == b"\x01\x00\x02\x00"
    for place in (0, 9, 13, len(record) - 1):
        with pytest.raises(ValueError):
            tr.read_frame(record[:place] + bytes([record[place] ^ 1]) + record[place + 1 :])


def test_starts_count_all_earlier_ids(spark, path, tmp_path):
    rows = [(i, "some words here " * (i % 7)) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    found = tr.document_token_records(spark, str(tmp_path), path).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(path), 0
    for row, (doc, text) in zip(found, rows, strict=True):
        ids = plain.encode(text, add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc, start, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_empty_table(spark, path, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert tr.document_token_records(spark, str(tmp_path), path).count() == 0
