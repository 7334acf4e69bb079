"""Stupid-backoff language-model scores with the whole table as the corpus.

N-gram counts live in tables partitioned by hash. Texts are held as blocks of
many documents; each block asks for the counts of its distinct n-grams once,
so even the commonest n-gram is shuffled only once for each block. One length of
n-grams is counted after the other, so that only its questions are on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.common import read, saved

ORDER = 3
BACKOFF = 0.4
BLOCK_WORDS = 1_000_000
NGRAMS_PER_PARTITION = 4_000_000


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all first bytes, then all second ones and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def ngram_hashes(words: np.ndarray, document: np.ndarray, order: int) -> list[np.ndarray]:
    """For each n up to ``order``, the hash of the n words that end at each position; 0 where a document has fewer."""
    out = [words]
    for n in range(2, order + 1):
        mixed = np.zeros_like(words)
        longer = out[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]
        longer = (longer ^ longer >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        longer ^= longer >> np.uint64(29)
        inside = document[n - 1 :] == document[: len(document) - n + 1]
        mixed[n - 1 :][inside] = longer[n - 2 :][inside] | np.uint64(1)
        out.append(mixed)
    return out


def word_blocks(documents: DataFrame) -> DataFrame:
    """Rows of about ``BLOCK_WORDS`` words: document ids, their lengths and hashed words.

    A longer text fills a row of its own.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        ids: list = []
        lengths: list[int] = []
        places: list[np.ndarray] = []

        def block() -> pd.DataFrame:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) | 1 for w in known), np.uint64, len(known))
            words = np.concatenate(places) if places else np.zeros(0, np.uint32)
            return pd.DataFrame({"doc_ids": [list(ids)], "lengths": [list(lengths)], "vocabulary": [hashes.tobytes()], "places": [pack(words)]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = (text or "").lower().split()
                ids.append(doc_id)
                lengths.append(len(words))
                places.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint32, len(words)))
                if sum(lengths) >= BLOCK_WORDS:
                    yield block()
                    known, ids, lengths, places = {}, [], [], []
        if ids:
            yield block()

    kind = documents.schema["doc_id"].dataType.simpleString()
    blocks = documents.select("doc_id", "text").mapInPandas(run, f"doc_ids array<{kind}>, lengths array<long>, vocabulary binary, places binary")
    return blocks.withColumn("block", F.concat_ws("-", F.spark_partition_id(), F.monotonically_increasing_id()))


def _grams(row: pd.Series, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    lengths = np.asarray(row["lengths"], np.int64)
    document = np.repeat(np.arange(len(lengths)), lengths)
    words = np.frombuffer(row["vocabulary"], np.uint64)[unpack(row["places"], np.uint32)] if len(document) else np.zeros(0, np.uint64)
    return lengths, document, ngram_hashes(words, document, order)


def _own_counts(document: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each position, how often its document has the same n-gram."""
    key = document * (int(place.max(initial=0)) + 1) + place
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    return counts[inverse]


def score(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, n_words, score): mean log10 stupid-backoff score of each text's words.

    Words are lower-cased runs of non-blank characters. Counts come from all
    other documents: what a document says itself never supports it, though an
    exact copy does. A word that no other document has counts as seen half a
    time. Null and empty texts have no words and the score null.
    """
    blocks = saved(word_blocks(documents), "word-blocks")
    total = blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = 1 + order * total // NGRAMS_PER_PARTITION
    edges = np.array([i * (2**64 // parts) for i in range(1, parts)], np.uint64)

    def count(n: int) -> DataFrame:
        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, row in batch.iterrows():
                    grams = _grams(row, n)[2][-1]
                    values, counts = np.unique(grams[grams > 0], return_counts=True)
                    cuts = [0, *np.searchsorted(values, edges), len(values)]
                    rows = [(row["block"], p, pack(values[a:b]), pack(counts[a:b].astype(np.uint32))) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                    yield pd.DataFrame(rows, columns=["block", "part", "ngrams", "counts"])

        def add(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
            ngrams = [unpack(x, np.uint64) for x in asked["ngrams"]]
            values, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
            counts = np.bincount(inverse, np.concatenate([unpack(x, np.uint32) for x in asked["counts"]]), len(values)).astype(np.int64)
            answers = np.split(counts[inverse], np.cumsum([len(x) for x in ngrams])[:-1])
            return pd.DataFrame({"block": asked["block"], "n": n, "part": asked["part"], "totals": [pack(x) for x in answers]})

        asked = blocks.mapInPandas(ask, "block string, part int, ngrams binary, counts binary")
        return saved(asked.groupBy("part").applyInPandas(add, "block string, n int, part int, totals binary"), "ngram-counts")

    answers = reduce(DataFrame.union, [count(n) for n in range(1, order + 1)])
    kind = documents.schema["doc_id"].dataType.simpleString()

    def judge(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in texts.iterrows():
            lengths, document, grams = _grams(row, order)
            others, own = [np.full(len(document), float(total))], [lengths[document].astype(float)]
            for n, values in enumerate(grams, 1):
                parts_of = answers[answers["n"] == n].sort_values("part")
                counts = np.concatenate([np.zeros(1), *(unpack(x, np.int64) for x in parts_of["totals"])])
                present = values > 0
                place = np.zeros(len(values), np.int64)
                place[present] = np.unique(values[present], return_inverse=True)[1] + 1
                own.append(_own_counts(document, place))
                others.append(np.where(present, counts[place] - own[-1], 0))
            rest = np.maximum(others[0] - own[0], 1)
            logs = np.log10(np.maximum(others[1], 0.5) / rest)
            for n in range(2, order + 1):
                context = np.concatenate([[0], others[n - 1][:-1]])
                seen = (others[n] > 0) & (context > 0)
                logs = np.where(seen, np.log10(np.maximum(others[n], 1) / np.maximum(context, 1)), np.where(grams[n - 1] > 0, logs + np.log10(BACKOFF), logs))
            sums = np.bincount(document, logs, len(lengths))
            out.append(pd.DataFrame({"doc_id": row["doc_ids"], "n_words": lengths, "score": np.where(lengths > 0, sums / np.maximum(lengths, 1), np.nan)}))
        return pd.concat(out) if out else pd.DataFrame({"doc_id": [], "n_words": [], "score": []})

    joined = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    scored = joined.applyInPandas(judge, f"doc_id {kind}, n_words long, score double")
    return scored.withColumn("score", F.when(F.col("n_words") > 0, F.col("score")))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trigram stupid-backoff score of every document against all others."""
    return score(read(spark, source_dir, "documents"))
