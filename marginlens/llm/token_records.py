"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A file is a run of frames, one per document in ascending id order:

    length      8 bytes  number of payload bytes
    check       4 bytes  masked CRC-32 of the length
    payload              id flag (1 byte), document id (8), width of a token id (1), token ids
    check       4 bytes  masked CRC-32 of the payload
    end         1 byte   a line feed

All numbers are little-endian.  Masking (rotate right by 15 bits, add 0xA282EAD8)
keeps a checksum that is stored beside data from matching that data by chance.
Spark's own writers and readers move the files, so they may lie in any store.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlens.llm.word_tokens import encoder

# Text bytes whose records share a file; a file is read whole by one task.
FILE_BYTES = 32 << 20
_HEAD = struct.Struct("<QI")
_TAIL = struct.Struct("<I")
_OPEN = struct.Struct("<?qB")
INDEX = "file int, offset long, length long, doc_id long, before long, n_tokens long"
_FILE_NUMBER = r"part-(\d+)[^/]*$"


def masked_crc(data: bytes) -> int:
    """The masked CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record; ``ids`` holds token ids of ``width`` bytes each."""
    payload = _OPEN.pack(doc_id is not None, doc_id or 0, width) + ids
    length = struct.pack("<Q", len(payload))
    return length + _TAIL.pack(masked_crc(length)) + payload + _TAIL.pack(masked_crc(payload)) + b"\n"


def read_frame(source: BinaryIO) -> tuple[int | None, np.ndarray] | None:
    """The document id and token ids of the record at the position of ``source``; None at its end.

    Seek to an offset of the index first to read one record.  Raises ValueError
    where a checksum does not match.
    """
    head = source.read(_HEAD.size)
    if not head:
        return None
    if len(head) < _HEAD.size or _HEAD.unpack(head)[1] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    payload = source.read(_HEAD.unpack(head)[0])
    check = source.read(_TAIL.size + 1)
    if check != _TAIL.pack(masked_crc(payload)) + b"\n":
        raise ValueError("damaged record")
    known, doc_id, width = _OPEN.unpack_from(payload)
    ids = np.frombuffer(payload, dtype=f"<u{width}", offset=_OPEN.size)
    return doc_id if known else None, ids


def _encode(path: str, end_id: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    encode = encoder(path)
    end = np.array([end_id], dtype=encode.dtype).tobytes()
    for rows in batches:
        for lo in range(0, len(rows), 256):
            part = rows.iloc[lo : lo + 256]
            documents = zip(part["doc_id"].tolist(), part["known"].tolist(), part["text"])
            width = encode.dtype.itemsize
            frames = [frame(doc_id if known else None, encode.encode(text) + end, width) for doc_id, known, text in documents]
            yield pd.DataFrame({"frame": frames})


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import io

    for files in batches:
        for number, content in zip(files["file"], files["content"]):
            source, rows, size = io.BytesIO(content), [], 0
            at = before = 0
            while found := read_frame(source):
                doc_id, ids = found
                rows.append((number, at, source.tell() - at, doc_id, before, len(ids), ids.astype("<u4").tobytes()))
                at, before, size = source.tell(), before + len(ids), size + len(ids)
                if size > 1 << 20:
                    yield _records(rows)
                    rows, size = [], 0
            yield _records(rows)


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each record lies, from its first bytes alone."""
    for files in batches:
        for number, content in zip(files["file"], files["content"]):
            rows, at, before = [], 0, 0
            while at < len(content):
                size, check = _HEAD.unpack_from(content, at)
                if check != masked_crc(content[at : at + 8]):
                    raise ValueError("damaged record length")
                known, doc_id, width = _OPEN.unpack_from(content, at + _HEAD.size)
                length, tokens = _HEAD.size + size + _TAIL.size + 1, (size - _OPEN.size) // width
                rows.append((number, at, length, doc_id if known else None, before, tokens))
                at, before = at + length, before + tokens
            found = pd.DataFrame(rows, columns=["file", "offset", "length", "doc_id", "before", "n_tokens"])
            yield found.astype({"doc_id": "Int64"})


def _records(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["file", "offset", "length", "doc_id", "before", "n_tokens", "ids"])
    return found.astype({"doc_id": "Int64"})


def write_records(docs: DataFrame, target: str, tokenizer: str, end_id: int = 1, file_bytes: int = FILE_BYTES) -> None:
    """Tokenize ``docs`` (columns doc_id and text) and write them under the new folder ``target``.

    Whole texts are encoded without special tokens and ``end_id`` closes each
    document; a null or empty text is that id alone.  Documents without an id come
    first; rows that share an id are ordered by a hash of their text.  Records lie in
    ``target/records`` and the index in ``target/index``: file number, offset and
    length in bytes, doc_id, and the number of tokens, in total and before the
    document in its file.  No documents give an index without rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 32)).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, -(-total // file_bytes))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(files, "doc_id", "tie")
    rows = rows.sortWithinPartitions("doc_id", "tie")
    rows = rows.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("known"), "text")
    frames = rows.mapInPandas(lambda b: _encode(tokenizer, end_id, b), "frame binary")
    # a text file is the bytes of its rows, each closed by a line feed
    frames = frames.select(F.substring(F.col("frame"), F.lit(1), F.octet_length("frame") - 1).cast("string").alias("value"))
    frames.write.option("lineSep", "\n").text(f"{target}/records")
    _record_files(spark, target).mapInPandas(_index, INDEX).write.parquet(f"{target}/index")


def _record_files(spark: SparkSession, target: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{target}/records")
    return files.select(F.regexp_extract("path", _FILE_NUMBER, 1).cast("int").alias("file"), "content")


def read_records(spark: SparkSession, target: str) -> DataFrame:
    """All records under ``target``, checked: file, offset, length, doc_id, before, n_tokens, ids.

    ``before`` counts the tokens before the document in its file; ``ids`` holds the
    token ids as little-endian unsigned 32-bit integers.
    """
    return _record_files(spark, target).mapInPandas(_decode, f"{INDEX}, ids binary")


def token_positions(spark: SparkSession, target: str) -> DataFrame:
    """Every record with ``start``, the number of token ids in all documents before it."""
    index = spark.read.parquet(f"{target}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    upto = F.sum("n").over(Window.orderBy("file")) - F.col("n")  # one row per file
    files = files.select("file", upto.alias("files_before"))
    return read_records(spark, target).join(F.broadcast(files), "file").withColumn("start", F.col("files_before") + F.col("before"))
