"""Cleaning of a document table for training, stage by stage.

Each stage reads what its predecessor wrote as Parquet. All but the last
return the columns of the documents; the last returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellcast.llm.bpe import encode_and_decode
from wellcast.llm.common import read, saved
from wellcast.llm.decontamination import drop_contaminated
from wellcast.llm.lines import drop_repeated_lines
from wellcast.llm.near_duplicates import keep_one_of_each_group
from wellcast.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokenize", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
