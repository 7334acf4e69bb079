"""Hard negatives for training embeddings, found by segment summaries.

A vector is cut into segments, and each segment is summed up by its mean and
its deviation, the length of what remains after the mean is taken off. For two
segments of n components the inner product is n times the product of the
means, give or take at most the product of the deviations. Candidates are
narrowed down with a single segment first, then with ever finer ones, and only
those that may still be among the wanted ones are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.llm.common import read, saved

SEGMENTS = 16
LEVELS = (1, 4, 16)
ROWS_PER_BLOCK = 20_000
ANCHORS_PER_BLOCK = 2_000
# Larger components could take an inner product out of 64 bits.
LARGEST = 1 << 26

_SUMMARISED = "vec_id long, label int, size int, vector array<long>, mean array<double>, deviation array<double>"


def summaries(vectors: np.ndarray, segments: int = SEGMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment of each row; the number of columns is a multiple of ``segments``."""
    parts = vectors.reshape(len(vectors), segments, -1).astype(float)
    means = parts.mean(axis=2)
    return means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def coarser(means: np.ndarray, deviations: np.ndarray, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Summaries of ``segments`` larger segments from those of finer ones with ``length`` components."""
    means, squares = (x.reshape(len(x), segments, -1) for x in (means, deviations**2))
    whole = means.mean(axis=2)
    return whole, np.sqrt((squares + length * (means - whole[:, :, None]) ** 2).sum(axis=2))


def summarised(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, label, vector) with segment summaries; the vector is padded with zeros."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["vector"].map(len)):
                padded = np.zeros((len(group), -(-size // SEGMENTS) * SEGMENTS), np.int64)
                padded[:, :size] = np.stack(group["vector"])
                means, deviations = summaries(padded)
                yield group.assign(size=size, vector=list(padded), mean=list(means), deviation=list(deviations))

    rows = vectors.select("vec_id", F.col("label").cast("int"), F.col("vector").cast("array<long>"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return rows.filter(usable).mapInPandas(run, _SUMMARISED)


class Block:
    """Vectors of one length with their summaries at every level."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.stack(rows["vector"])
        means, deviations = np.stack(rows["mean"]), np.stack(rows["deviation"])
        length = self.vectors.shape[1] // SEGMENTS
        self.levels = [(self.vectors.shape[1] // n, *coarser(means, deviations, length, n)) for n in LEVELS]

    def best(self, anchor: Block, at: int, allowed: np.ndarray, k: int, low: int | None = None, high: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the k highest scores from ``low`` to ``high`` with vector ``at`` of ``anchor``.

        Ties go to the smaller id. A row leaves the search when its bounds lie
        outside the range, or below the lower bounds of k rows surely within.
        """
        low, high = -np.inf if low is None else low, np.inf if high is None else high
        rows = np.flatnonzero(allowed)
        for (length, means, deviations), (_, own_means, own_deviations) in zip(self.levels, anchor.levels, strict=True):
            middle, spread = length * (means[rows] @ own_means[at]), deviations[rows] @ own_deviations[at]
            # Scores are whole numbers; one more covers the rounding of the bounds.
            spread += 1 + 1e-9 * np.abs(middle)
            least, most = middle - spread, middle + spread
            open_ = (most >= low) & (least <= high)
            within = least[(least >= low) & (most <= high)]
            if len(within) >= k:
                open_ &= most >= np.partition(within, len(within) - k)[len(within) - k]
            rows = rows[open_]
        scores = self.vectors[rows] @ anchor.vectors[at]
        inside = (scores >= low) & (scores <= high)
        rows, scores = rows[inside], scores[inside]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]


def _meeting(anchors: DataFrame, rows: DataFrame) -> tuple:
    """Blocks of anchors beside blocks of rows, ready to be searched pair by pair."""
    blocks, groups = 1 + rows.count() // ROWS_PER_BLOCK, 1 + anchors.count() // ANCHORS_PER_BLOCK
    number = F.xxhash64("vec_id")
    asked = anchors.withColumn("part", F.pmod(number, F.lit(groups)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    data = rows.withColumn("block", F.pmod(number, F.lit(blocks)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    # New names for the columns, which come from the same table on both sides.
    keys = ["size", "part", "block"]
    return asked.toDF(*asked.columns).groupBy(*keys).cogroup(data.toDF(*data.columns).groupBy(*keys))


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and vector, an array of whole numbers;
    ``anchors`` has the vec_id of those to mine for. An anchor's positives are
    the ``positives`` other vectors of its label with the highest inner
    products. Each positive gets up to ``negatives`` vectors of other labels,
    highest first, whose score lies between ``low`` and ``high`` per cent of
    the positive's. Ties go to the smaller id.

    Vectors without an id or a label, empty ones and those with a missing
    component, or one of 2^26 or more, take no part. Vectors of different
    lengths are not compared. Of rows that share an id the smallest counts.
    """
    columns = ["vec_id", "label", "size", "vector", "mean", "deviation"]
    usable = summarised(vectors)
    one = usable.groupBy("vec_id").agg(F.min(F.struct(*columns[1:])).alias("row")).select("vec_id", "row.*")
    rows = saved(one, "summaries")
    asked = saved(rows.join(anchors.select("vec_id").distinct(), "vec_id"), "anchors")

    def near(wanted: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(wanted) and len(found):
            anchor, block = Block(wanted), Block(found)
            for at, (own, label) in enumerate(zip(anchor.ids, anchor.labels, strict=True)):
                best, scores = block.best(anchor, at, (block.labels == label) & (block.ids != own), positives)
                out += [(own, i, s) for i, s in zip(block.ids[best], scores, strict=True)]
        return _frame(out, ["anchor_id", "positive_id", "positive_score"])

    found = _meeting(asked, rows).applyInPandas(near, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
    lists = chosen.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    paired = saved(asked.join(lists, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")

    def hard(wanted: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(wanted) and len(found):
            anchor, block = Block(wanted), Block(found)
            for at, (own, label, ids, scores) in enumerate(zip(anchor.ids, anchor.labels, wanted["positive_ids"], wanted["positive_scores"], strict=True)):
                others = block.labels != label
                for positive, score in zip(ids, map(int, scores), strict=True):
                    best, products = block.best(anchor, at, others, negatives, -(-low * score // 100), high * score // 100)
                    out += [(own, positive, i, score, s) for i, s in zip(block.ids[best], products, strict=True)]
        return _frame(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    mined = _meeting(paired, rows).applyInPandas(hard, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = mined.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, in steps of 1/256.

    Every seventh embedding takes the next label, which stands for labels that
    disagree with the vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    vectors = read(spark, source_dir, "embeddings").filter(finite).select("vec_id", moved, steps)
    return mine(vectors, vectors.filter("vec_id % 100 = 0"))
