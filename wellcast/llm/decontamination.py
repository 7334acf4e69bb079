"""Benchmark items in documents, found within an edit budget.

An item cut into one more piece than it may have edits keeps at least one
piece unchanged wherever it occurs. Exact hits of the pieces come from one
pass over the text; the surrounding passage is then verified with Myers'
bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.common import read

ERROR_RATE = 0.08
MIN_CHARACTERS = 24
BLOCK_CHARACTERS = 2_000_000


def normalise(text: str | None) -> str:
    """Lower case, with every run of white space as one blank."""
    return " ".join((text or "").lower().split())


class Item:
    """One benchmark text with the bit masks of its characters."""

    def __init__(self, text: str, error_rate: float = ERROR_RATE):
        self.text, self.length = text, len(text)
        self.short = self.length < MIN_CHARACTERS
        self.budget = 0 if self.short else int(self.length * error_rate)
        self.masks: dict[str, int] = {}
        for i, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        """(offset, piece), one more than the item may have edits."""
        cuts = [i * self.length // (self.budget + 1) for i in range(self.budget + 2)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def distance(self, passage: str) -> int:
        """Fewest edits that turn the item into any part of ``passage``."""
        full, top = (1 << self.length) - 1, 1 << self.length - 1
        plus, minus, now, best = full, 0, self.length, self.length
        for c in passage:
            equal = self.masks.get(c, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | (full & ~(horizontal | plus)), plus & horizontal
            now += bool(up & top) - bool(down & top)
            best = min(best, now)
            up, down = up << 1 & full, down << 1 & full
            plus, minus = down | (full & ~(vertical | up)), up & vertical
        return best


class ItemFinder:
    def __init__(self, items: dict[str, list], error_rate: float = ERROR_RATE):
        """``items``: ids by normalised text."""
        self.items = [(Item(text, error_rate), ids) for text, ids in items.items()]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (item, _) in enumerate(self.items):
            for offset, piece in item.pieces():
                places.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        if places:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Smallest distance of each item that occurs, by its number."""
        text = normalise(text)
        best: dict[int, int] = {}
        checked: dict[int, list[int]] = {}
        if not self.items:
            return best
        for end, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                if best.get(number) == 0:
                    continue
                item = self.items[number][0]
                start = end + 1 - size - offset
                if item.short and (text[max(0, start - 1) : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                    continue
                # A window verified for a nearby hit has covered this one.
                seen = checked.setdefault(number, [])
                if seen and start - seen[-1] <= item.budget and start >= seen[-1] - item.budget:
                    continue
                seen.append(start)
                if text.startswith(item.text, max(0, start)):
                    best[number] = 0
                    continue
                distance = item.distance(text[max(0, start - 2 * item.budget) : start + item.length + 3 * item.budget])
                if distance <= item.budget:
                    best[number] = min(distance, best.get(number, distance))
        return best


def item_blocks(benchmark: DataFrame, shortest: int = 1) -> Iterator[Broadcast]:
    """Ids by normalised text of the items from ``shortest`` characters on, sent to the tasks in blocks of about ``BLOCK_CHARACTERS``."""
    items = benchmark.select("item_id", "text").filter(F.length("text") >= shortest).distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS
    for number in range(blocks):
        texts: dict[str, list] = {}
        for row in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect():
            if len(text := normalise(row["text"])) >= shortest:
                texts.setdefault(text, []).append(row["item_id"])
        yield benchmark.sparkSession.sparkContext.broadcast(texts)


def find_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, distance) of every benchmark item in every whole text.

    Case and white space don't count. Items of fewer than ``MIN_CHARACTERS``
    characters are found without edits and as whole words only; null and empty
    ones match nothing. Repeated items give one row each. Each block of items takes one pass over the
    documents, so the benchmark's size has no limit.
    """
    doc_kind, item_kind = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()

    def finder_of(shared: Broadcast):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(shared.value, error_rate)
            for batch in batches:
                rows = [
                    (doc_id, item_id, distance)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for number, distance in finder.find(text).items()
                    for item_id in finder.items[number][1]
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance"])

        return run

    texts = documents.select("doc_id", "text")
    found = [texts.mapInPandas(finder_of(block), f"doc_id {doc_kind}, item_id {item_kind}, distance int") for block in item_blocks(benchmark)]
    return reduce(DataFrame.union, found)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.

    Items of fewer than ``MIN_CHARACTERS`` characters, such as a common word,
    occur in clean documents too and prove no leak.
    """

    def clean_of(shared: Broadcast):
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = ItemFinder(shared.value)
            for texts in batches:
                yield pd.Series([not finder.find(text) for text in texts], dtype=bool)

        return run

    for block in item_blocks(read(spark, source_dir, "benchmark"), MIN_CHARACTERS):
        docs = docs.filter(F.pandas_udf(clean_of(block), "boolean")("text"))
    return docs


def find_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each benchmark item that a document contains, with its edit distance."""
    return find_items(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))

