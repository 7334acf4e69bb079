"""Near-duplicate documents by an inverted join of MinHash coordinates.

Each document is posted under its MinHash values. Two documents whose word
shingles have the wanted similarity agree in many of them, so values that no
other document has are skipped, and of the rest each document posts only as
many of its rarest as are sure to meet a partner (prefix filtering). Pairs
that agree in enough coordinates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellcast.llm.common import read, saved
from wellcast.llm.components import components

SIMILARITY = 80  # per cent
COORDINATES = 64
MATCHES = 36  # similar pairs agree in fewer coordinates once in about 200,000 cases
LEFT_BLOCK, RIGHT_BLOCK = 500, 4_000

# White space is 0x20 and 0x09 to 0x0D; A-Z become lower case.
_BYTES = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_KEYS = np.random.default_rng(5).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


class Shingles:
    """Hashed sets of word shingles."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        """Sorted hashes of a text's shingles; shorter texts have one of all their words."""
        words = [w for w in (text or "").encode("utf-8", "replace").translate(_BYTES).split(b" ") if w]
        if len(self.known) > 500_000:
            self.known.clear()
        known = self.known
        hashes = np.fromiter((known.get(w) or known.setdefault(w, xxhash.xxh3_64_intdigest(w)) for w in words), np.uint64, len(words))
        size = max(1, min(self.words, len(words)))
        mixed = np.full(max(0, len(words) - size + 1), size, np.uint64)
        for i in range(size if len(words) else 0):
            mixed = (mixed ^ hashes[i : len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


def coordinates(shingles: np.ndarray) -> np.ndarray:
    """The 32 high bits of the least hash under each key."""
    out = np.empty(COORDINATES, np.uint64)
    for i, key in enumerate(_KEYS):
        mixed = (shingles ^ key) * key
        mixed ^= mixed >> np.uint64(32)
        out[i] = (mixed * np.uint64(0xD6E8FEB86659FD93)).min()
    return (out >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, coordinates) of every whole text.

    The digest identifies the shingle set. Empty sets have neither.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(words)
        for batch in batches:
            sets = [shingles.of(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "coordinates": [coordinates(s) if len(s) else None for s in sets],
                }
            )

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, digest binary, coordinates array<int>")


def postings(classes: DataFrame) -> DataFrame:
    """(posting, id, shared): each document under the rarest of the values it shares."""
    posted = classes.select("id", F.posexplode("coordinates").alias("at", "value")).select("id", F.xxhash64("at", "value").alias("posting"))
    frequent = posted.groupBy("posting").agg(F.count("*").alias("documents")).filter("documents > 1")
    own = Window.partitionBy("id")
    ranked = posted.join(frequent, "posting").select(
        "posting", "id", F.count("*").over(own).alias("shared"), F.row_number().over(own.orderBy("documents", "posting")).alias("place")
    )
    return ranked.filter(F.col("place") <= F.col("shared") - MATCHES + 1).drop("place")


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that agree in enough coordinates and whose full sets are similar."""
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("id").alias(end), F.col("coordinates").alias(f"coordinates_{end}")), end)
    agree = F.aggregate(F.zip_with("coordinates_a", "coordinates_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    pairs = pairs.filter(agree >= MATCHES).select("a", "b")
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.filter(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * SIMILARITY).select("a", "b")


def _similar(left: list[np.ndarray], right: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Positions of all similar pairs of two lists of shingle sets."""
    sizes = np.array([len(s) for s in right])
    values, owner = np.concatenate(right), np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    for i, one in enumerate(left):
        first, last = np.searchsorted(values, one), np.searchsorted(values, one, "right")
        hits = np.concatenate([owner[a:b] for a, b in zip(first, last, strict=True)])
        common = np.bincount(hits, minlength=len(right))
        for j in np.flatnonzero(common * 100 >= (sizes + len(one) - common) * SIMILARITY):
            yield i, int(j)


def remaining_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs (a, b) between the parts of a group that are not linked yet.

    ``groups`` is (id, cluster, component): no similar pair crosses clusters.
    In each cluster the documents outside its largest component are compared
    with all others, block by block.
    """
    parts = groups.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    whole = parts.groupBy("cluster").agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("component", "n").alias("main")).filter("size > most")
    rows = groups.join(whole, "cluster").join(sets, "id")
    lefts, rights = F.ceil((F.col("size") - F.col("most")) / LEFT_BLOCK), F.ceil(F.col("size") / RIGHT_BLOCK)
    block = F.xxhash64("id")
    right = rows.withColumn("right", F.pmod(block, rights)).withColumn("left", F.explode(F.sequence(F.lit(0).cast("long"), lefts - 1)))
    left = rows.filter("component <> main").withColumn("left", F.pmod(block, lefts)).withColumn("right", F.explode(F.sequence(F.lit(0).cast("long"), rights - 1)))

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"a": [], "b": []})
        found = list(_similar(list(a["shingles"]), list(b["shingles"])))
        pairs = pd.DataFrame({"a": a["id"].to_numpy()[[i for i, _ in found]], "b": b["id"].to_numpy()[[j for _, j in found]], "part": b["component"].to_numpy()[[j for _, j in found]]})
        # One link to each component says it all.
        return pairs[pairs["a"] != pairs["b"]].drop_duplicates(["a", "part"])[["a", "b"]]

    block = ["cluster", "left", "right"]
    # Renamed, as both sides come from the same rows.
    left = left.select(*block, "id", "shingles").toDF("cluster_a", "left_a", "right_a", "id", "shingles")
    right = right.select(*block, "id", "component", "shingles")
    return left.groupBy("cluster_a", "left_a", "right_a").cogroup(right.groupBy(*block)).applyInPandas(run, "a long, b long")


def near_duplicates(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents are linked if at least 80 per cent of their shingles of
    ``words`` words are common; ``component_id`` is the smallest id that
    links reach. Equal sets count as one document. Null, empty and blank texts
    have no shingle and no link. Rows that repeat an id share its result, and
    rows without an id form no group.
    """
    sketched = saved(sketches(documents, words), "sketches")
    classes = saved(sketched.filter("doc_id is not null and n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("coordinates").alias("coordinates")), "classes")
    posted = saved(postings(classes), "postings")
    # The document that shares most values has the fewest words of its own: most of a group is similar to it.
    leaders = posted.groupBy("posting").agg(F.max_by("id", F.struct("shared", -F.col("id"))).alias("leader"))
    pairs = saved(posted.join(leaders, "posting").filter("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct(), "pairs")
    clusters = components(pairs)
    members = documents.select("doc_id", "text").join(clusters.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(words)
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [shingles.of(t).view(np.int64) for t in batch["text"]]})

    sets = saved(members.mapInPandas(run, "id long, shingles array<long>").dropDuplicates(["id"]), "shingle-sets")
    links = saved(confirmed(pairs, classes, sets), "links")
    linked = components(links)
    groups = clusters.withColumnRenamed("component", "cluster").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = saved(remaining_links(saved(groups, "groups"), sets), "more-links")
    if not more.isEmpty():
        linked = components(links.union(more))
    named = classes.select("digest", "id").join(linked, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    result = sketched.drop("coordinates").join(named, "digest", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def group_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by shingles of four words."""
    return near_duplicates(read(spark, source_dir, "documents"), 4)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with the smallest id of each group that is similar by shingles of five words."""
    gone = near_duplicates(docs, 5).filter("not kept").select(F.col("doc_id").alias("repeated_doc_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["repeated_doc_id"], "left_anti")
