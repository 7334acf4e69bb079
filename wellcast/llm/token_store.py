"""Token ids on disk as compressed byte planes with a chunk index.

A store is a folder with two Parquet tables. ``chunks`` holds whole documents
in ascending id order. Their ids are cut into blocks of fixed size; each block
is transposed into its four byte planes, which are compressed one by one: the
high bytes of small numbers nearly vanish. ``index`` holds the position of
every chunk in the whole sequence and the documents it spans.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.boundaries import shared_encoder, slices
from wellcast.llm.common import read
from wellcast.session import new_work_dir

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
END_ID = 2
_CHUNK = "part int, seq int, start_in_part long, n_ids long, doc_ids array<{kind}>, n_tokens array<long>, planes array<binary>"


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes, four for each block of ``BLOCK_IDS`` ids."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = (np.frombuffer(ids[i : i + 4 * BLOCK_IDS], np.uint8).reshape(-1, 4).T for i in range(0, len(ids), 4 * BLOCK_IDS))
    return [pack(np.ascontiguousarray(plane).tobytes()) for block in blocks for plane in block]


def from_planes(planes: list[bytes]) -> bytes:
    """Inverse of :func:`to_planes`."""
    unpack = zstandard.ZstdDecompressor().decompress
    out = []
    for i in range(0, len(planes), 4):
        out.append(np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[i : i + 4]], axis=1).tobytes())
    return b"".join(out)


def write_store(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the store to the new folder ``path``.

    ``tokenizer`` is the text of a tokenizer file. Each document ends with
    ``end_id``; a null text has that id alone. Null ids come first. Rows that
    repeat an id stay next to each other.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], np.uint32)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(shared.value, plain_text=True), TaskContext.get().partitionId()
        seq, start, doc_ids, ids = 0, 0, [], []

        def chunk() -> pa.RecordBatch:
            joined = b"".join(ids)
            values = [part, seq, start, len(joined) // 4, doc_ids, [len(x) // 4 for x in ids], to_planes(joined)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        id_type = None
        for batch in batches:
            if id_type is None:
                id_type = batch.schema.field("doc_id").type
                types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.list_(pa.binary())]
                names = ["part", "seq", "start_in_part", "n_ids", "doc_ids", "n_tokens", "planes"]
            size = sum(map(len, ids))
            for rows in slices(batch, "text"):
                flat, counts = encoder.encode(rows["text"])
                for doc_id, own in zip(rows["doc_id"], np.split(flat, np.cumsum(counts)[:-1]), strict=True):
                    doc_ids.append(doc_id.as_py())
                    ids.append(np.concatenate([own, end]).tobytes())
                    size += len(ids[-1])
                    if size >= 4 * CHUNK_IDS:
                        yield chunk()
                        seq, start, doc_ids, ids, size = seq + 1, start + size // 4, [], [], 0
        if ids:
            yield chunk()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _CHUNK.format(kind=kind)).write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    # One sum for each write task reaches the driver.
    sums = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = accumulate((r["n"] for r in sums), initial=0)
    first = spark.createDataFrame([(r["part"], b) for r, b in zip(sums, before, strict=False)], "part int, before long")
    index = chunks.join(first, "part").select(
        "part", "seq", (F.col("before") + F.col("start_in_part")).alias("start"), "n_ids", F.array_min("doc_ids").alias("first_doc"), F.array_max("doc_ids").alias("last_doc")
    )
    index.write.parquet(f"{path}/index")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document; ``ids`` are little-endian 32-bit integers."""
    chunks = spark.read.parquet(f"{path}/chunks").select("part", "seq", "doc_ids", "n_tokens", "planes")
    index = spark.read.parquet(f"{path}/index").select("part", "seq", "start")
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = from_planes(batch["planes"][row].as_py())
                ends = np.cumsum(batch["n_tokens"][row].as_py())
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(starts + batch["start"][row].as_py(), pa.int64()), pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return chunks.join(index, ["part", "seq"]).drop("part", "seq").mapInArrow(run, f"doc_id {kind}, start long, ids binary")


def store_documents(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents to a store and digest what it returns.

    One row per document: its id, the number of ids before it, its number of
    ids with the end id, and their crc32 as little-endian 32-bit integers.
    The tokenizer file defaults to that in ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_work_dir(spark, "token-store")
    write_store(read(spark, source_dir, "documents"), tokenizer, path)
    stored = read_store(spark, path)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
