"""Language identification: multinomial naive Bayes over hashed letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.common import fold, read

BUCKETS = 1 << 15
MAX_PER_LANGUAGE = 50_000
CHUNK = 1 << 20
SMOOTHING = 0.5


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all letter trigrams and the index of the text of each.

    Letters are lower-cased; every run of other characters, and either end,
    counts as one blank. Trigrams without a letter in the middle are skipped.
    """
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("\0\0".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts) + 1), [2, *(len(t) + 2 for t in texts)])
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    middle = np.flatnonzero(codes[1:-1]) + 1
    mixed = (codes[middle - 1] * np.uint64(0x9E3779B97F4A7C15)) ^ (codes[middle] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (codes[middle + 1] * np.uint64(0x165667B19E3779F9))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(49)).astype(np.int64), owner[middle] - 1


def _chunks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about ``CHUNK`` characters, with their positions."""
    at: list[int] = []
    group: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        text = text or ""
        for start in range(0, len(text), CHUNK):
            at.append(i)
            group.append(text[start : start + CHUNK])
            size += len(group[-1])
            if size >= CHUNK:
                yield at, group
                at, group, size = [], [], 0
    if group:
        yield at, group


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # (bucket, language)
    log_prior: np.ndarray

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language and its posterior; ``und`` and 0 without a letter."""
        total = np.zeros((len(texts), len(self.languages)))
        seen = np.zeros(len(texts), np.int64)
        for at, group in _chunks(texts):
            bucket, owner = trigrams(group)
            counts = np.bincount(owner, minlength=len(group))
            np.add.at(seen, at, counts)
            for k in range(len(self.languages)):
                np.add.at(total[:, k], at, np.bincount(owner, self.log_probability[bucket, k], len(group)))
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        total += self.log_prior
        total = np.exp(total - total.max(axis=1, keepdims=True))
        best = total.argmax(axis=1)
        posterior = total.max(axis=1) / total.sum(axis=1)
        return [self.languages[b] if n else "und" for b, n in zip(best, seen, strict=True)], np.where(seen > 0, posterior, 0.0)


def fit(documents: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> LanguageModel:
    """Count trigrams of rows with a non-null ``lang``.

    Of languages with more than ``max_per_language`` rows, a sample of about
    that size by a hash of the id is read. The driver gets the summed counts:
    ``BUCKETS`` numbers for each language.
    """
    rows = documents.select("doc_id", "text", "lang").filter("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    code = {name: i for i, name in enumerate(languages)}
    share = {name: min(1.0, max_per_language / sizes[name]) for name in languages}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            batch = batch[batch["draw"] < batch["lang"].map(share)]
            lang = batch["lang"].map(code).to_numpy(np.int64)
            for at, group in _chunks(batch["text"].tolist()):
                bucket, owner = trigrams(group)
                counts += np.bincount(lang[np.asarray(at)][owner] * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)
        for k in np.flatnonzero(counts.any(axis=1)):
            bucket = np.flatnonzero(counts[k])
            yield pd.DataFrame({"language": k, "bucket": bucket, "n": counts[k, bucket]})

    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000.0
    summed = rows.withColumn("draw", draw).mapInPandas(run, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    counts[summed["bucket"], summed["language"]] += summed["n"]
    prior = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(prior / prior.sum()))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, posterior = shared.value.classify(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": posterior})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, lang_pred string, score double")


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out third.

    One row per document: its id, whether it was held out, the likeliest
    language (``und`` for texts without a letter) and its posterior.
    """
    documents = read(spark, source_dir, "documents")
    model = fit(documents.filter(fold("doc_id", 3) != 1))
    found = identify(documents, model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
