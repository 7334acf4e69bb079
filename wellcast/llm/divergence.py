"""How far the sources of a language differ in their words.

Every source of a language is compared with every other over the language's
whole vocabulary. The counts form a sparse matrix of sources and terms, kept
by term. Each source takes its terms one by one through that index and adds
what a term contributes to a dense row with one place for each other source
(Gustavson's way to multiply sparse matrices), so no pair of postings is ever
written out. Terms that a source lacks have a share too; their part is added
as if all were missing, and corrected where a term is present.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.llm.common import read, saved

# Counts held in a worker before they are handed on, and compared at a time.
HELD_COUNTS = 1 << 18
BLOCK_COUNTS = 1 << 19

# Letters A to Z in lower case, other ASCII characters as blanks.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): partial counts of occurrences and documents.

    A term is a run of ASCII letters and characters outside ASCII. Only A to Z
    are lower-cased. Null texts have no terms; a null lang or source is ''.
    """

    def rows(held: dict[tuple, tuple[Counter, Counter]]) -> pa.RecordBatch:
        keys = [(lang, source, term, n, docs[term]) for (lang, source), (counts, docs) in held.items() for term, n in counts.items()]
        lang, source, term, n, docs = zip(*keys, strict=True)
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(values, kind) for values, kind in zip((lang, source, term, n, docs), types, strict=True)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for text, lang, source in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True):
                words = (text.as_py() or "").encode().translate(_TERM_BYTES).split()
                if not words:
                    continue
                counts, docs = held.setdefault((lang, source), (Counter(), Counter()))
                size -= len(counts)
                counts.update(words)
                docs.update(set(words))
                size += len(counts)
                if size > HELD_COUNTS:
                    yield rows(held)
                    held, size = {}, 0
        if held:
            yield rows(held)

    return _named(documents, "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _named(documents: DataFrame, *others: str) -> DataFrame:
    blank = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return documents.select(*others, *blank)


def _share(count: str, total: str, kept: str) -> Column:
    """1 + floor(10^9 (count + 2) / (total + 2 kept)) in exact numbers; null without kept terms."""
    return F.expr(f"1 + (CAST({count} AS DECIMAL(20,0)) + 2) * 1000000000BD DIV NULLIF({total} + 2BD * {kept}, 0)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV ({p} + {q})")


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q)) of positive whole numbers up to about 10^9."""
    return (p - q) ** 2 // (p + q)


def accumulate(term: np.ndarray, group: np.ndarray, share: np.ndarray, zero: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(group, row) of every group with terms here; a row has a sum for each group.

    ``term``, ``group`` and ``share`` describe the counts of some terms, and
    ``zero`` is the share of a missing term in each group. Adding the rows of
    two groups, each at the other's place, gives the distance of the two over
    these terms, less what it would be without any count: terms present in
    one group compare with the zero share of the other, and terms present in
    both are corrected in the row of the smaller group alone.
    """
    order = np.argsort(term, kind="stable")
    term, group, share = term[order], group[order], share[order]
    first = np.flatnonzero(np.diff(term, prepend=term[0] - 1)) if len(term) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(term)))
    place = np.repeat(np.arange(len(first)), sizes)
    by_group = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[by_group], prepend=-1))
    for rows in np.split(by_group, starts[1:]) if len(starts) else []:
        own = group[rows[0]]
        nothing = zero[own]
        row = np.zeros(len(zero), np.int64)
        for value, times in zip(*np.unique(share[rows], return_counts=True), strict=True):
            row += times * (distance(value, zero) - distance(nothing, zero))
        # As many terms at a time as keep their postings within a block.
        steps = np.cumsum(sizes[place[rows]]) // BLOCK_COUNTS
        for part in np.split(rows, np.flatnonzero(np.diff(steps)) + 1):
            length = sizes[place[part]]
            ends = np.cumsum(length)
            peers = np.repeat(first[place[part]] - (ends - length), length) + np.arange(ends[-1])
            mine = np.repeat(share[part], length)
            mine, peers = mine[group[peers] > own], peers[group[peers] > own]
            other, theirs = group[peers], share[peers]
            np.add.at(row, other, distance(mine, theirs) - distance(mine, zero[other]) - distance(nothing, theirs) + distance(nothing, zero[other]))
        row[own] = 0
        yield int(own), row


def _block_rows(counts: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
    """Sums for pairs of groups over the terms of one block."""
    zero = peers.sort_values("place")["zero"].to_numpy()
    out = []
    for own, row in accumulate(*(counts[c].to_numpy() for c in ("term_id", "place", "share")), zero) if len(counts) else []:
        others = np.flatnonzero(row)
        out.append(pd.DataFrame({"low": np.minimum(own, others), "high": np.maximum(own, others), "part_value": row[others]}))
    result = pd.concat(out) if out else pd.DataFrame({"low": [], "high": [], "part_value": []})
    return result.assign(lang=peers["lang"].iloc[0] if len(peers) else "")


def audit(documents: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    A language keeps the terms that occur in ``least_docs`` of its documents.
    With n occurrences of a term, N of all kept terms and V kept terms, its
    share is 1 + floor(10^9 (n + 2) / (N + 2 V)); shares p and q are
    floor((p - q)^2 / (p + q)) apart. Part ``pair`` ranks the other sources of
    the language by the sum over all kept terms, part ``term`` the source's
    ``top_terms`` terms that are more frequent in it than in the language.
    Ties go to the smaller item. Documents without terms still name their
    source, repeated rows count each time, and an empty table gives no rows.
    """
    cells = term_counts(documents).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = cells.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("term_n"), F.collect_list(F.struct("source", "n")).alias("postings"))
    index = saved(by_term.filter(F.col("docs") >= least_docs).drop("docs").withColumn("term_id", F.monotonically_increasing_id()), "term-index")
    counts = index.select("lang", "term", "term_id", "term_n", F.inline("postings"))

    langs = index.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("term_n").alias("lang_n"), F.sum(F.size("postings")).alias("held"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("group_n"), F.count("*").alias("own_terms"))
    groups = _named(documents).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = groups.withColumns({
        "place": F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1,
        "zero": _share("0", "group_n", "kept"),
        "blocks": (1 + F.col("held") / BLOCK_COUNTS).cast("int"),
    })
    groups = saved(groups, "sources")

    shares = counts.join(groups.drop("own_terms"), ["lang", "source"]).withColumn("share", _share("n", "group_n", "kept"))
    blocked = shares.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "term_id", "place", "share")
    peers = groups.filter("kept > 0").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "place", "zero").toDF("lang", "block", "place", "zero")
    sums = blocked.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block")).applyInPandas(_block_rows, "lang string, low int, high int, part_value long")
    sums = sums.groupBy("lang", "low", "high").agg(F.sum("part_value").alias("present"))

    # Every pair of sources is part of the result.
    left = groups.select("lang", "kept", F.col("source").alias("a"), F.col("place").alias("low"), F.col("zero").alias("zero_a"))
    right = groups.select("lang", F.col("source").alias("b"), F.col("place").alias("high"), F.col("zero").alias("zero_b"))
    absent = F.when(F.col("kept") > 0, F.col("kept") * _distance("zero_a", "zero_b")).otherwise(0)
    pairs = left.join(right, "lang").filter("low < high").join(sums, ["lang", "low", "high"], "left")
    pairs = pairs.withColumn("value", absent + F.coalesce("present", F.lit(0)))
    sides = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    pairs = pairs.select("lang", "value", F.inline(sides)).withColumn("part", F.lit("pair"))

    terms = shares.withColumn("whole", _share("term_n", "lang_n", "kept")).filter("share > whole").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("share", "whole").alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms).select(*columns)
    return pairs.withColumn("rank", F.row_number().over(order)).select(*columns).unionByName(ranked)


def audit_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the sources of all documents, by language."""
    return audit(read(spark, source_dir, "documents"))
