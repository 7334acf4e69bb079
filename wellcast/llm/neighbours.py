"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code is the signs of its components. Codes are cut into segments
of one byte. If two codes differ in fewer than (radius + 1) bits per segment,
some segment differs in at most ``radius`` bits. The search looks up segments
at growing radii and stops as soon as the k-th verified distance lies within
what the radii searched so far are sure to have found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellcast.llm.common import read

CODES_PER_BLOCK = 50_000
QUERIES_PER_BLOCK = 5_000

_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_AT_DISTANCE = [np.flatnonzero(_BITS == r).astype(np.uint8) for r in range(9)]


class SegmentIndex:
    """Codes (rows of bytes) grouped by the value of each byte."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.first = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order, strict=True)]

    def search(self, query: np.ndarray, k: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, distances) of all codes up to the distance of the k-th member.

        ``members`` is the number of vectors that share each code.
        """
        segments = len(query)
        new = np.ones(len(self.codes), bool)
        rows, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        within = np.zeros(8 * segments + 1, np.int64)  # members by distance
        for radius in range(9):
            for s in range(segments):
                keys = query[s] ^ _AT_DISTANCE[radius]
                hits = np.concatenate([self.order[s][self.first[s][key] : self.first[s][key + 1]] for key in keys.astype(np.int64)])
                hits = hits[new[hits]]
                new[hits] = False
                distance = _BITS[self.codes[hits] ^ query].sum(axis=1, dtype=np.int64)
                rows.append(hits)
                distances.append(distance)
                np.add.at(within, distance, members[hits])
                # s + 1 segments are searched to this radius, the others to one less.
                covered = radius * segments + s
                if within[: covered + 1].sum() >= k:
                    row, distance = np.concatenate(rows), np.concatenate(distances)
                    kept = distance <= np.searchsorted(np.cumsum(within), k)
                    return row[kept], distance[kept]
        return np.concatenate(rows), np.concatenate(distances)


def codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code) by the sign of each component; null and empty vectors are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [np.packbits(np.asarray(v, float) > 0).tobytes() for v in batch["embedding"]]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "code": packed})

    rows = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    return rows.mapInPandas(run, "vec_id long, code binary")


def nearest(coded: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, distance, rank): the k nearest vectors of each query.

    ``coded`` and ``queries`` are (vec_id, code). A vector is no neighbour of
    itself; ties go to the smaller id. Codes of another length are not
    compared. Vectors with equal codes are one entry that carries its k + 1
    smallest ids, so a very common vector costs no more than a rare one.
    Blocks of queries meet blocks of entries; each pair of blocks is searched
    on its own and its k best are merged.
    """
    numbered = coded.distinct().withColumn("place", F.row_number().over(Window.partitionBy("code", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id"))).filter(F.col("place") <= k + 1)
    entries = numbered.groupBy("code").agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, k + 1).alias("ids"))
    n_entries, n_queries = entries.count(), queries.count()
    blocks, groups = 1 + n_entries // CODES_PER_BLOCK, 1 + n_queries // QUERIES_PER_BLOCK
    data = entries.withColumn("block", F.pmod(F.xxhash64("code"), F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = queries.distinct().withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def run(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, found in left.groupby(left["code"].map(len)):
            wanted = right[right["code"].map(len) == size]
            index = SegmentIndex(np.frombuffer(b"".join(found["code"]), np.uint8).reshape(-1, size))
            ids = found["ids"].to_numpy()
            members = np.array([len(x) for x in ids])
            for query_id, code in zip(wanted["vec_id"], wanted["code"], strict=True):
                rows, distances = index.search(np.frombuffer(code, np.uint8), k + 1, members)
                pairs = sorted((int(d), int(i)) for row, d in zip(rows, distances, strict=True) for i in ids[row] if i != query_id)
                out += [(query_id, i, d) for d, i in pairs[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "distance"])

    found = asked.groupBy("part", "block").cogroup(data.groupBy("part", "block")).applyInPandas(lambda key, q, d: run(key, d, q), "query_id long, vec_id long, distance int")
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings, by Hamming distance of sign codes, of every fiftieth embedding."""
    coded = codes(read(spark, source_dir, "embeddings"))
    return nearest(coded, coded.filter("vec_id % 50 = 0"), 10)
