"""Document quality score from text statistics.

A Gaussian kernel over a few statistics of each text is approximated by
random Fourier features. A ridge regression on them is fitted by normal
equations that are summed partition by partition; isotonic regression turns
its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.calibration import fit_isotonic
from wellcast.llm.common import fold, labelled_sample, read, saved

MAX_LABELLED = 200_000
FOURIER_FEATURES = 256
RIDGE = 1e-3
ROWS_PER_SUM = 20_000

# Byte classes: 0 letter, 1 digit, 2 white space, 3 sentence mark, 4 other symbol, 5 not ASCII.
_CLASS = np.full(256, 4, np.uint8)
for _chars, _kind in ((b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", 0), (b"0123456789", 1), (b" \t\n\r\v\f", 2), (b".,;:!?'\"()-", 3)):
    _CLASS[list(_chars)] = _kind
_CLASS[128:] = 5


def text_statistics(text: str | None) -> list[float]:
    """Length, character classes, repetition and word shape of one text."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    share = np.bincount(_CLASS[raw], minlength=6) / max(1, len(raw))
    n = max(1, len(words))
    ends = sum(w[-1] in ".!?" for w in words)
    return [
        np.log1p(len(words)),
        *share[1:],
        np.log1p(max(0, len(text) - n) / n),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        ends / n,
        sum(not w[0].isalnum() and not w[-1].isalnum() for w in words) / n,
        sum(len(w) <= 3 for w in words) / n,
    ]


N_STATISTICS = len(text_statistics(""))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    centres: np.ndarray
    rates: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.centres, self.rates)


def measure(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [text_statistics(t) for t in batch["text"]]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, statistics array<double>")


def fit(measured: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on measured rows joined to (doc_id, label) rows.

    Without any label every score is 0.5.
    """
    rows = saved(measured.join(labels, "doc_id").select("statistics", F.col("label").cast("double").alias("label")), "quality-training")
    n = rows.count()
    draw = np.random.default_rng(seed)
    stats = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    moments = rows.agg(*[F.avg(s) for s in stats], *[F.stddev_pop(s) for s in stats]).first()
    model = QualityModel(
        mean=np.array([m or 0.0 for m in moments[:N_STATISTICS]]),
        scale=np.array([s if s and s > 1e-9 else 1.0 for s in moments[N_STATISTICS:]]),
        frequencies=draw.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, FOURIER_FEATURES)),
        phases=draw.uniform(0, 2 * np.pi, FOURIER_FEATURES),
        weights=np.zeros(FOURIER_FEATURES + 1),
        centres=np.array([0.0]),
        rates=np.array([0.5]),
    )
    if not n:
        return model

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, target = 0.0, 0.0
        for batch in batches:
            x = model.features(np.stack(batch["statistics"]))
            gram, target = gram + x.T @ x, target + x.T @ batch["label"].to_numpy()
        if np.ndim(gram):
            yield pd.DataFrame({"gram": [gram.tobytes()], "target": [target.tobytes()]})

    parts = rows.repartition(1 + n // ROWS_PER_SUM).mapInPandas(sums, "gram binary, target binary").collect()
    gram = sum(np.frombuffer(p["gram"]) for p in parts).reshape(FOURIER_FEATURES + 1, -1)
    target = sum(np.frombuffer(p["target"]) for p in parts)
    model.weights = np.linalg.solve(gram + RIDGE * max(n, 100) / 100 * np.eye(len(gram)), target)

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"raw": model.features(np.stack(batch["statistics"])) @ model.weights, "label": batch["label"]})

    model.centres, model.rates = fit_isotonic(rows.mapInPandas(raw, "raw double, label double"), -0.5, 1.5)
    return model


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with a ``score`` column: the probability of label 1."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["score"] = shared.value.score(np.stack(batch["statistics"]))
                yield batch[["doc_id", "score"]]

    kind = measured.schema["doc_id"].dataType.simpleString()
    return measured.mapInPandas(run, f"doc_id {kind}, score double")


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth.

    One row per document: its id, whether it was held out, the probability of
    good quality, and 1 from a probability of 0.3 on. Empty and null texts are
    scored like any other.
    """
    measured = saved(measure(read(spark, source_dir, "documents")), "quality-statistics")
    labels = labelled_sample(read(spark, source_dir, "labels"), "quality", MAX_LABELLED).filter(fold("doc_id", 5) != 0)
    scored = score(measured, fit(measured, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
