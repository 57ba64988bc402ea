"""Token ids of documents in length-delimited binary files, with an offset index.

A file is a run of records, one per document:

    length of the payload      unsigned 64-bit
    its masked CRC-32          unsigned 32-bit
    payload                    token ids, unsigned 16-bit (32-bit for large vocabularies)
    the payload's masked CRC   unsigned 32-bit

all little-endian.  The index is a Parquet table with one row per record, naming
its file and offset, so that records can be read in any order.  A mask keeps a
checksum apart from the checksum of data that holds checksums.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from contextlib import ExitStack
from zlib import crc32

import numpy as np
import pyarrow as pa
import tokenizers
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from revisit.sources.storage import RunFolder
from revisit.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Bytes before and after a record's payload.
_HEAD, _TAIL = 12, 4
# Words whose ids a process remembers in a generation, and words encoded in one call.
_REMEMBERED, _TOGETHER = 400_000, 1000
# White space to Python's split() but not to tokenizers.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_INDEX = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("shard", pa.int32()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("width", pa.int32()),
        ("before", pa.int64()),
    ]
)


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits plus a constant."""
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record of a file."""
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def read_frame(data: bytes) -> bytes:
    """The payload of one record; fails if a checksum or the length is wrong."""
    length, check = struct.unpack_from("<QI", data)
    if masked_crc(data[:8]) != check or len(data) != _HEAD + length + _TAIL:
        raise ValueError("a token record has a damaged length")
    payload = data[_HEAD : -_TAIL]
    if masked_crc(payload) != struct.unpack("<I", data[-_TAIL :])[0]:
        raise ValueError("a token record has a damaged payload")
    return payload


class WordEncoder:
    """Encodes texts word by word, so that a word met again costs a look-up.

    For tokenizers that lower-case, drop white space and end every word with a token marked
    ``</w>``; no token then spans two words, and a text's ids are its words' ids
    in a row.  Control strings inside a text are ordinary text.
    """

    def __init__(self, tokenizer_json: str, kind: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.kind, self.known, self.older = kind, {}, {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Add words to ``known``: those of letters only many to a call, the others one by one."""
        plain = [word for word in new if word.isalpha()]
        single = [word for word in new if not word.isalpha()]
        parts = [plain[i : i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        for part, ids in zip(parts, self._encode([" ".join(part) for part in parts])):
            stops = (np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize
            if len(stops) != len(part):  # lower-casing gave a letter a mark of its own
                single += part
                continue
            data, start = ids.tobytes(), 0
            for word, stop in zip(part, stops.tolist()):
                self.known[word] = data[start:stop]
                start = stop
        self.known.update((word, ids.tobytes()) for word, ids in zip(single, self._encode(single)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; null is an empty text."""
        if len(self.known) > _REMEMBERED:
            self.known, self.older = {}, self.known
        split = [None if any(s in (text or "") for s in _SEPARATORS) else (text or "").split() for text in texts]
        new = {word for words in split if words for word in words} - self.known.keys()
        # Words of the last generation that are still in use move on to this one.
        again = new & self.older.keys()
        self.known.update((word, self.older[word]) for word in again)
        new -= again
        # The tokenizer lower-cases, so an ASCII word costs the same ids in any case.
        lower = {word: word.lower() for word in new if word.isascii() and not word.islower()}
        new = (new - lower.keys() | set(lower.values())) - self.known.keys()
        # A word of letters with one mark after it is the word, then the mark.
        marked = {word for word in new if len(word) > 1 and word[-1] in ".,!?;:" and word[:-1].isalpha()}
        bare = {word[:-1] for word in marked} | {word[-1] for word in marked}
        self._learn(list((new - marked | bare) - self.known.keys()))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1]]) for word in marked)
        self.known.update((word, self.known[low]) for word, low in lower.items())
        return [
            self._encode([text])[0].tobytes() if words is None else b"".join(map(self.known.__getitem__, words))
            for text, words in zip(texts, split)
        ]


def worker_encoder(tokenizer_json: str, kind: str) -> WordEncoder:
    """The encoder of this Python process, which keeps the words it learnt from task to task.

    It is held by the ``tokenizers`` package: this module may be sent to the process
    anew with every task.
    """
    held = vars(tokenizers).setdefault("_word_encoders", {})
    key = (kind, hashlib.sha256(tokenizer_json.encode()).digest())
    if key not in held:
        held.clear()
        held[key] = WordEncoder(tokenizer_json, kind)
    return held[key]


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write ``doc_id, text`` rows as records below ``folder`` and return the unsaved index.

    Documents are in ascending order of ``doc_id`` over all files (null first, and
    rows that share an id in order of a hash of their texts); each ends with
    ``end_id``.  The index has ``doc_id, shard, file, offset, length, width, before``,
    with the bytes of an id and the number of ids earlier in the same file.  Save it before use: saving
    runs the writing tasks, and a task that runs again writes a file of its own.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        tokenizer_json = source.read()
    kind = "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task = TaskContext.get()
        encoder, end = worker_encoder(tokenizer_json, kind), np.array([end_id], dtype=kind).tobytes()
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root)
        file = f"records-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        offset = before = 0
        with storage.open_output_stream(f"{root}/{file}") as out:
            for batch in batches:
                rows = []
                for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                    record = frame(ids + end)
                    out.write(record)
                    rows.append((doc, task.partitionId(), file, offset, len(record), len(end), before))
                    offset, before = offset + len(record), before + len(ids) // len(end) + 1
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _INDEX.types)], schema=_INDEX)

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.mapInArrow(write, "doc_id long, shard int, file string, offset long, length long, width int, before long")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Add ``ids`` to index rows: the record's token ids as little-endian unsigned 32-bit integers.

    Rows may come in any order and number; every record is checked as it is read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            with ExitStack() as stack:
                files = {f: stack.enter_context(storage.open_input_file(f"{root}/{f}")) for f in set(batch["file"].to_pylist())}
                # Some records at a time, so that memory holds a part of a file only.
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    found = [
                        np.frombuffer(read_frame(files[file].read_at(length, offset)), dtype=f"<u{width}").astype("<u4").tobytes()
                        for file, offset, length, width in zip(*(part[c].to_pylist() for c in ("file", "offset", "length", "width")))
                    ]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], names=[*part.schema.names, "ids"])

    return index.mapInArrow(read, StructType([*index.schema.fields, StructField("ids", BinaryType())]))


def document_token_records(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token records, read them back and describe each record.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the ids of all documents before
    it, its ids with the end id, and their checksum.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    run = RunFolder(spark, "token-records")
    folder = f"{run.path}/files"
    index = run.keep(write_records(read_table(spark, data_dir, "documents"), folder, tokenizer_path), "index")
    found = read_records(index, folder).select(
        "doc_id", "shard", "before", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    # One row per file, ordered to count the ids of the files before it.
    shards = index.groupBy("shard").agg(F.max_by(F.struct("before", "length", "width"), "offset").alias("last"))
    ids = F.col("last.before") + F.expr(f"(last.length - {_HEAD + _TAIL}) div last.width")
    earlier = shards.select("shard", (F.sum(ids).over(Window.orderBy("shard")) - ids).alias("earlier"))
    return found.join(earlier, "shard").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
