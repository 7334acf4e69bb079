"""Toxicity by maximum-scoring segments.

Every token carries the log-odds of standing in a toxic document, shrunk by
Dirichlet priors. A linear scan finds all maximal passages of high total
score. The best passage of a document is judged against the extreme-value
distribution of best passages in clean documents of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.calibration import fit_isotonic
from wellcast.llm.common import fold, labelled_sample, read, saved

MAX_LABELLED = 200_000
PRIOR = 8.0  # documents that a prior weighs
STEM = 5  # bytes at the start of a word that give its prior
DRIFT = 0.7  # taken from each token's log-odds, so that clean text scores below 0
LOW, HIGH = -10.0, 40.0  # range of the standardised passage score

# ASCII letters and digits stay, lower-cased; other ASCII characters separate words.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def tokens(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, total) in one pass.

    A segment is maximal if no part of it has a higher total and no longer
    segment with that property contains it. Tokens without a positive score
    are only crossed through their running sum. Each segment knows the nearest
    earlier one with a smaller sum before it, so the search for that one skips
    what lies between, and the time stays in proportion to the text.
    """
    running = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before it, sum at its end, nearest smaller
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, before, at = i, i + 1, running[i], running[i + 1]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= at:
                found.append((start, end, before, at, k))
                break
            start, before = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, float(y - x)) for a, b, x, y, _ in found]


class _Scores(dict):
    """Log-odds by token; a word that was not learned gets those of its stem."""

    def __init__(self, words: dict[bytes, float], stems: dict[bytes, float]):
        super().__init__(words)
        self.stems = stems

    def __missing__(self, word: bytes) -> float:
        return self.stems.get(word[:STEM], 0.0)


@dataclass
class ToxicityModel:
    words: dict[bytes, float] = field(default_factory=dict)
    stems: dict[bytes, float] = field(default_factory=dict)
    location: float = 0.0  # Gumbel location of clean documents of one token
    growth: float = 0.0  # and its increase with the logarithm of the length
    scale: float = 1.0
    centres: np.ndarray = field(default_factory=lambda: np.array([0.0]))
    rates: np.ndarray = field(default_factory=lambda: np.array([0.5]))

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of tokens and all maximal passages (token range, total)."""
        if not isinstance(self.words, _Scores):
            self.words = _Scores(self.words, self.stems)
        words = tokens(text)
        scores = np.fromiter(map(self.words.__getitem__, words), float, len(words)) - DRIFT
        return len(words), maximal_segments(scores)

    def standardise(self, length: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Distance of the best total from what clean texts of that length reach."""
        return (best - self.location - self.growth * np.log(np.maximum(length, 1))) / self.scale

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Probability of each text, and its significant passages.

        A passage is significant if its own total makes label 1 likelier than not.
        """
        found = [self.passages(t) for t in texts]
        length = np.array([n for n, _ in found], float)
        best = np.array([max((s[2] for s in segments), default=0.0) for _, segments in found])
        score = np.interp(self.standardise(length, best), self.centres, self.rates)
        kept = [
            [s for s in segments if np.interp(self.standardise(n, s[2]), self.centres, self.rates) > 0.5] if p > 0.5 else []
            for p, (n, segments) in zip(score, found, strict=True)
        ]
        return score, kept


def _share(toxic: np.ndarray, clean: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Posterior share of toxic documents with ``PRIOR`` documents at the prior share."""
    return (toxic + PRIOR * prior) / (toxic + clean + PRIOR)


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from (doc_id, label) rows; without both labels every score is 0.5.

    ``labels`` is bounded by the caller and is sent to all tasks.
    """
    texts = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "label")
    texts = saved(texts, "toxicity-training")
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    base = sizes[1] / (sizes[0] + sizes[1])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = set(tokens(text))
                seen[label].update(words)
                seen[label].update({w[:STEM] + b"*" for w in words})
        for label in (0, 1):
            if seen[label]:
                yield pd.DataFrame({"word": list(seen[label]), "label": label, "n": list(seen[label].values())})

    n = [F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(name) for k, name in ((1, "toxic"), (0, "clean"))]
    # A token of fewer documents is judged by its stem alone.
    table = texts.mapInPandas(count, "word binary, label int, n long").groupBy("word").agg(*n).filter("toxic + clean >= 3").toPandas()
    table["word"] = table["word"].map(bytes)
    is_stem = table["word"].str[-1:] == b"*"
    stems, words = table[is_stem], table[~is_stem]
    stem_share = pd.Series(_share(stems["toxic"], stems["clean"], base).to_numpy(), stems["word"].str[:-1])
    word_share = _share(words["toxic"].to_numpy(), words["clean"].to_numpy(), words["word"].str[:STEM].map(stem_share).fillna(base).to_numpy())

    def odds(share: np.ndarray) -> np.ndarray:
        return np.log(share / (1 - share)) - np.log(base / (1 - base))

    model = ToxicityModel(dict(zip(words["word"], odds(word_share), strict=True)), {k: float(odds(v)) for k, v in stem_share.items()})

    def best(model: ToxicityModel):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [shared.value.passages(t) for t in batch["text"]]
                yield pd.DataFrame({"label": batch["label"], "length": [n for n, _ in found], "best": [max((s[2] for s in segments), default=0.0) for _, segments in found]})

        return run

    passages = saved(texts.mapInPandas(best(model), "label int, length long, best double"), "toxicity-passages")
    # Gumbel parameters by moments: a line through the clean documents' best totals over log length.
    size = F.log(F.greatest("length", F.lit(1)))
    clean = passages.filter("label = 0").agg(F.regr_slope("best", size), F.regr_intercept("best", size), F.stddev_pop("best"), F.avg("best")).first()
    slope = max(0.0, clean[0] or 0.0)
    model.scale = max(0.25, (clean[2] or 0.0) * np.sqrt(6) / np.pi)
    model.growth = slope
    model.location = (clean[1] if clean[0] and clean[0] > 0 else clean[3] or 0.0) - 0.5772 * model.scale
    standard = (F.col("best") - model.location - model.growth * size) / model.scale
    model.centres, model.rates = fit_isotonic(passages.select(standard.alias("raw"), "label"), LOW, HIGH)
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) of every whole text.

    ``passages`` holds the significant ones as token ranges with their totals.
    A null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            probability, passages = shared.value.judge(batch["text"].tolist())
            rows = [[{"start": a, "end": b, "total": s} for a, b, s in found] for found in passages]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": probability, "passages": rows})

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, passages array<struct<start: int, end: int, total: double>>"
    return documents.select("doc_id", "text").mapInPandas(run, schema)


def learn(spark: SparkSession, documents: DataFrame, source_dir: str) -> ToxicityModel:
    """Model of the ``labels`` table, without the held-out third."""
    labels = labelled_sample(read(spark, source_dir, "labels"), "toxic", MAX_LABELLED)
    return fit(documents, labels.filter(fold("doc_id", 3) != 1))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned outside the held-out third.

    One row per document: its id, whether it was held out, the probability of
    being toxic, 1 from a probability of 0.7 on, and the significant passages.
    """
    documents = read(spark, source_dir, "documents")
    scored = score(documents, learn(spark, documents, source_dir))
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without the documents whose toxicity is 0.7 or more."""
    model = learn(spark, docs, source_dir)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.judge(texts.tolist())[0])

    return docs.filter(F.pandas_udf(run, "double")("text") < 0.7)
