"""Near-duplicate lines across all documents.

Lines are compared by their character shingles. MinHash values of each line
are banded so that similar lines meet in some band with high probability. In a
large table unlike lines meet as well; most of them go by their sketches, a few
bits of every MinHash value. The others are compared exactly, first with two
leaders of the band, of which one differs from band to band, then with all lines
of the band that this has not linked. Similar lines form components, of which
the first line stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.llm.common import read, saved
from wellcast.llm.components import components

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 10
ROWS = 4
SKETCH_BITS = 3  # of each MinHash value
# Of lines with a similarity of 0.8 that meet in a band, about 4 in 100,000 differ in more values.
MOST_DIFFERENT = 16
CHUNK = 1 << 17
LEFT_BLOCK, RIGHT_BLOCK = 1 << 16, 1 << 18  # characters
PAIRS = 1 << 18
LEAST_SLICE = 500_000

_KEYS = np.random.default_rng(11).integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def document_lines(text: str | None) -> list[tuple[int, str]]:
    """(line number, line without blanks at its ends) of all lines that are not blank."""
    return [(i, line) for i, part in enumerate((text or "").split("\n")) if (line := part.strip(" "))]


def line_key(line: str) -> int:
    """Signed 64-bit hash; two of n different lines share it with a probability of about n * n / 2^65."""
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) - (1 << 63)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of all lines, and where each line's begin.

    A line that is shorter than a shingle has one, of all its characters.
    """
    padded = [line.ljust(SHINGLE, "\0") for line in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    mixed = np.zeros(len(codes) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        mixed = (mixed ^ codes[i : len(mixed) + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    sizes = np.array([len(line) for line in padded])
    ends = np.cumsum(sizes)
    inside = np.ones(len(codes), bool)
    for i in range(1, SHINGLE):
        inside[ends - i] = False
    return mixed[inside[: len(mixed)]], np.concatenate([[0], np.cumsum(sizes - SHINGLE + 1)[:-1]])


def minhashes(lines: list[str]) -> np.ndarray:
    """A row of ``BANDS * ROWS`` MinHash values for each line.

    They are the least products of the shingle hashes with different odd
    numbers: each number puts the shingles in another order.
    """
    out = np.empty((len(lines), BANDS * ROWS), np.uint64)
    start = 0
    while start < len(lines):
        end, size = start, 0
        while end < len(lines) and (end == start or size + len(lines[end]) <= CHUNK):
            size += len(lines[end])
            end += 1
        hashes, first = shingle_hashes(lines[start:end])
        for i, factor in enumerate(_KEYS):
            out[start:end, i] = np.minimum.reduceat(hashes * factor, first)
        start = end
    return out


def mixed_bands(values: np.ndarray) -> np.ndarray:
    """``BANDS`` keys for each row of MinHash values; each mixes ``ROWS`` of them."""
    out = np.empty((len(values), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(values), band + 1, np.uint64)
        for i in range(band * ROWS, (band + 1) * ROWS):
            key = (key ^ values[:, i]) * np.uint64(0xD6E8FEB86659FD93)
            key ^= key >> np.uint64(32)
        out[:, band] = key
    return out.view(np.int64)


def band_keys(lines: list[str]) -> np.ndarray:
    """A row of ``BANDS`` keys for each line."""
    return mixed_bands(minhashes(lines))


def sketches(values: np.ndarray) -> np.ndarray:
    """``SKETCH_BITS`` integers for each row of MinHash values; each has one bit of every value."""
    bits = values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SKETCH_BITS)
    place = np.arange(values.shape[1], dtype=np.uint64)
    planes = [((bits >> np.uint64(i) & np.uint64(1)) << place).sum(axis=1, dtype=np.uint64) for i in range(SKETCH_BITS)]
    return np.stack(planes, axis=1).view(np.int64)


def signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, key, bands, sketch) of all lines that are not blank.

    Only the first of equal lines that are read together has ``bands`` and ``sketch``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                rows = [(doc_id, no, line) for doc_id, text in zip(part["doc_id"], part["text"], strict=True) for no, line in document_lines(text)]
                if rows:
                    ids, numbers, lines = map(list, zip(*rows, strict=True))
                    distinct = {line: at for at, line in reversed(list(enumerate(lines)))}
                    values = minhashes(list(distinct))
                    bands, sketch = np.full(len(lines), None), np.full(len(lines), None)
                    bands[list(distinct.values())] = list(mixed_bands(values))
                    sketch[list(distinct.values())] = list(sketches(values))
                    yield pd.DataFrame({"doc_id": ids, "line_no": numbers, "key": [line_key(x) for x in lines], "bands": bands, "sketch": sketch})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, line_no int, key long, bands array<long>, sketch array<long>")


def texts_at(documents: DataFrame, places: DataFrame) -> DataFrame:
    """(key, line) of the lines at ``places`` (doc_id, line_no)."""
    wanted = places.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [line for text, numbers in zip(batch["text"], map(set, batch["numbers"]), strict=True) for no, line in document_lines(text) if no in numbers]
            yield pd.DataFrame({"key": [line_key(x) for x in lines], "line": lines})

    texts = documents.select("doc_id", "text").join(wanted, "doc_id").select("text", "numbers")
    return texts.mapInPandas(run, "key long, line string").dropDuplicates(["key"])


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; for these integers sorting is much faster than the hashing of ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given ranges, and for each the number of its range."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) + (starts - np.cumsum(sizes) + sizes)[which]


def pieces(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of ``sizes`` that add up to about ``PAIRS`` each."""
    if len(sizes):
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // PAIRS)) + 1
        yield from map(slice, [0, *cuts], [*cuts, len(sizes)])


def alike(entries: np.ndarray, token: np.ndarray, starts: np.ndarray, sizes: np.ndarray, m: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the shingle sets of lines ``a`` and ``b`` have a Jaccard similarity of 0.8 or more.

    ``entries`` are the sorted values line * m + token of all sets, with every
    ``token`` below m; a line's set has ``sizes`` of them from ``starts`` on.
    """
    out = np.zeros(len(a), bool)
    fits = np.flatnonzero(np.minimum(sizes[a], sizes[b]) >= SIMILARITY * np.maximum(sizes[a], sizes[b]))
    for piece in pieces(sizes[a[fits]]):
        at = fits[piece]
        one, other = a[at], b[at]
        which, place = ranges(starts[one], sizes[one])
        wanted = other[which] * m + token[place]
        hit = entries[np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)] == wanted
        common = np.bincount(which[hit], minlength=len(one))
        out[at] = common >= SIMILARITY * (sizes[one] + sizes[other] - common)
    return out


def similar(pairs: pd.DataFrame) -> np.ndarray:
    """Whether ``line_a`` and ``line_b`` are similar, for each row."""
    out = [np.zeros(0, bool)]
    # Up to 2,000 lines at a time, so that a line's number fits in 11 bits above 52 bits of a shingle's hash.
    for at in range(0, len(pairs), 1000):
        part = pairs.iloc[at : at + 1000]
        number, lines = pd.factorize(np.concatenate([part["line_a"], part["line_b"]]))
        hashes, first = shingle_hashes(list(lines))
        owner = np.repeat(np.arange(len(lines)), np.diff(first, append=len(hashes)))
        entries = distinct(owner << 52 | (hashes >> np.uint64(12)).astype(np.int64))
        sizes = np.bincount(entries >> 52, minlength=len(lines))
        out.append(alike(entries, entries & (1 << 52) - 1, np.cumsum(sizes) - sizes, sizes, 1 << 52, number[: len(part)], number[len(part) :]))
    return np.concatenate(out)


def missing_links(rows: pd.DataFrame) -> pd.DataFrame:
    """(a, b) keys of similar lines of one cell whose components differ.

    ``rows`` has (cell, on_left, on_right, key, component, line); lines on the
    left are compared with those on the right. The shingles of a line are put in
    order, the rarest first. What two lines have in common begins at their first
    common shingle, so in similar lines that comes early: within the first ninth
    of the shorter line and the first fifth of the longer one. Only lines that
    share such a shingle are compared in full.
    """
    hashes, first = shingle_hashes(list(rows["line"]))
    owner = np.repeat(np.arange(len(rows)), np.diff(first, append=len(hashes)))
    # Mixed with the cell, as lines of different cells are not compared.
    values, token, counts = np.unique(hashes ^ rows["cell"].to_numpy().view(np.uint64)[owner], return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(values))
    entries = distinct(owner * len(values) + rank[token])
    owner, token = np.divmod(entries, len(values))
    sizes = np.bincount(owner, minlength=len(rows))
    starts = np.cumsum(sizes) - sizes
    after = sizes[owner] - np.arange(len(entries)) + starts[owner]
    component, found = rows["component"].to_numpy(), [np.empty(0, np.int64)]
    share = 2 * SIMILARITY / (1 + SIMILARITY)  # of the mean size of two similar lines is common at least
    for least_left, least_right in ((share, SIMILARITY), (SIMILARITY, share)):
        left, right = (
            np.flatnonzero((after >= least * sizes[owner] - 1e-6) & rows[side].to_numpy()[owner]) for side, least in (("on_left", least_left), ("on_right", least_right))
        )
        right = right[np.argsort(token[right], kind="stable")]
        begin = np.searchsorted(token[right], token[left])
        shared = np.searchsorted(token[right], token[left], "right") - begin
        for piece in pieces(shared):
            which, at = ranges(begin[piece], shared[piece])
            one, other = left[piece][which], right[at]
            a, b = owner[one], owner[other]
            near = np.minimum(after[one], after[other]) >= share * (sizes[a] + sizes[b]) / 2 - 1e-6
            near &= component[a] != component[b]
            found.append(distinct(a[near] * len(rows) + b[near]))
    a, b = np.divmod(distinct(np.concatenate(found)), len(rows))
    similar_pairs = alike(entries, token, starts, sizes, len(values), a, b)
    a, b, key = a[similar_pairs], b[similar_pairs], rows["key"].to_numpy()
    # One link to each component says it all.
    return pd.DataFrame({"a": key[a], "b": key[b], "part": component[b]}).drop_duplicates(["a", "part"])[["a", "b"]]


def in_slices(rows: DataFrame, texts: DataFrame, column: str, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The links that ``find`` returns for all ``rows``, a slice of them after the other.

    ``find`` joins the rows to their texts, and a text recurs in many rows. A
    slice has about half as many rows as there are texts, so that its shuffle
    files, which go before the next one, take less disk than the texts do.
    """
    n = 1 + 2 * rows.count() // max(texts.count(), LEAST_SLICE)
    slices = (rows.filter(F.pmod(F.xxhash64(column), F.lit(n)) == i) for i in range(n))
    return reduce(DataFrame.union, [saved(find(part), "line-links") for part in slices])


def remaining_links(met: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar pairs (a, b) between the parts of a band that are not linked yet.

    ``met`` is (band, key) and ``groups`` (key, component, size). In each band
    the lines outside its largest component are compared with all others. Large
    bands are cut into blocks, and each pair of blocks is a cell of its own.
    """
    members = met.join(groups, "key")
    parts = members.groupBy("band", "component").agg(F.sum("size").alias("n"))
    bands = parts.groupBy("band").agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("component", "n").alias("main")).filter("all > most")
    rows = members.join(bands, "band").select(
        "band", "key", "component", (F.col("component") != F.col("main")).alias("outside"),
        F.ceil((F.col("all") - F.col("most")) / LEFT_BLOCK).alias("lefts"), F.ceil(F.col("all") / RIGHT_BLOCK).alias("rights"),
    ).withColumns({"own_left": F.expr("pmod(xxhash64(key), lefts)"), "own_right": F.expr("pmod(xxhash64(key, 1), rights)")})
    # A line outside stands on the left of a row of cells, and every line on the right of a column of them.
    across = "transform(sequence(0L, rights - 1), x -> struct(own_left AS l, x AS r, true AS on_left, x = own_right AS on_right))"
    down = "transform(sequence(0L, lefts - 1), x -> struct(x AS l, own_right AS r, false AS on_left, true AS on_right))"
    cells = F.expr(f"if(outside, concat({across}, filter({down}, x -> x.l <> own_left)), {down})")
    placed = rows.select("band", "key", "component", F.explode(cells).alias("at"))
    placed = placed.select(F.xxhash64("band", "at.l", "at.r").alias("cell"), "at.on_left", "at.on_right", "key", "component")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows["cell"] == rows["cell"].iloc[-1]
            rest, rows = rows[last], rows[~last]
            length = rows["line"].str.len()
            share = (length.cumsum() - length).groupby(rows["cell"]).transform("min") // RIGHT_BLOCK
            for _, part in rows.groupby(share):
                yield missing_links(part)
        if rest is not None:
            yield missing_links(rest)

    def find(part: DataFrame) -> DataFrame:
        return part.join(texts, "key").repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "a long, b long")

    return in_slices(saved(placed, "line-cells"), texts, "cell", find)


def meeting_lines(signed: DataFrame) -> DataFrame:
    """(key, band) of the lines that meet others in a band."""
    banded = signed.filter(F.col("bands").isNotNull()).dropDuplicates(["key"]).select("key", F.explode("bands").alias("band"))
    # A window counts them, as a join with the counts would shuffle the bands twice.
    return banded.withColumn("lines", F.count("*").over(Window.partitionBy("band"))).filter("lines > 1").drop("lines")


def promising_lines(met: DataFrame, signed: DataFrame) -> DataFrame:
    """The rows of ``met`` (key, band) whose line has another in its band with much the same sketch."""
    names = [f"sketch_{i}" for i in range(SKETCH_BITS)]
    sketch = signed.filter(F.col("sketch").isNotNull()).groupBy("key").agg(*(F.min(F.col("sketch")[i]).alias(name) for i, name in enumerate(names)))
    rows = saved(met.join(sketch, "key"), "line-sketches")
    others = rows.select(*(F.col(name).alias(f"other_{name}") for name in rows.columns))
    different = reduce(Column.bitwiseOR, [F.col(name).bitwiseXOR(F.col(f"other_{name}")) for name in names])
    alike = (F.col("band") == F.col("other_band")) & (F.col("key") != F.col("other_key")) & (F.bit_count(different) <= MOST_DIFFERENT)
    return rows.join(others, alike, "left_semi").select("key", "band")


def with_leaders(met: DataFrame) -> DataFrame:
    """``met`` (key, band) with the two leaders of each band, ``least`` and ``other``, and its number of ``lines``."""
    band = Window.partitionBy("band")
    other = F.min(F.col("key").bitwiseXOR(F.col("band"))).over(band).bitwiseXOR(F.col("band"))
    return met.withColumns({"least": F.min("key").over(band), "other": other, "lines": F.count("*").over(band)})


def line_groups(documents: DataFrame, signed: DataFrame) -> DataFrame:
    """(id, component) keys of the lines that are similar to others, directly or by way of others."""
    met = promising_lines(saved(meeting_lines(signed), "line-bands"), signed)
    met = saved(with_leaders(met), "line-leaders")
    led = met.select("key", F.explode(F.array("least", "other")).alias("leader")).filter("key <> leader")
    pairs = saved(led.select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct(), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    places = signed.select("key", "doc_id", "line_no").join(wanted, "key").groupBy("key").agg(F.min(F.struct("doc_id", "line_no")).alias("place")).select("place.*")
    texts = saved(texts_at(documents, places), "line-texts")
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[similar(batch), ["a", "b"]]

    def find(part: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            part = part.join(texts.select(F.col("key").alias(end), F.col("line").alias(f"line_{end}")), end)
        return part.mapInPandas(run, "a long, b long")

    links = in_slices(pairs, texts, "a", find)
    linked = components(links)
    groups = texts.select("key", F.length("line").alias("size")).join(linked.withColumnRenamed("id", "key"), "key", "left")
    groups = saved(groups.select("key", "size", F.coalesce("component", "key").alias("component")), "line-parts")
    # In a band of two lines the leaders have met all.
    more = remaining_links(met.filter("lines > 2").select("band", "key"), groups, texts)
    return linked if more.isEmpty() else components(links.union(more))


def mark_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, first_doc_id, first_line_no, kept) for every line that is not blank.

    Equal and similar lines form a component, named by its first line in order
    of document id and line number; that one alone is kept. Lines are compared
    without white space at their ends. Blank lines and null texts give no row.
    Rows that repeat a document id share its lines' positions.
    """
    signed = saved(signatures(documents), "line-signatures")
    groups = line_groups(documents, signed)
    lines, place = signed.select("doc_id", "line_no", "key"), F.struct("doc_id", "line_no")
    firsts = lines.groupBy("key").agg(F.min(place).alias("first"))
    named = saved(firsts.join(groups.withColumnRenamed("id", "key"), "key", "left").select("key", "first", F.coalesce("component", "key").alias("component")), "line-groups")
    best = named.groupBy("component").agg(F.min("first").alias("first"))
    first_of = named.select("key", "component").join(best, "component").select("key", "first")
    marked = lines.select("key", place.alias("place")).join(first_of, "key")
    return marked.select("place.*", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"), F.col("place").eqNullSafe(F.col("first")).alias("kept"))


def mark_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`mark_lines` of the ``documents`` table."""
    return mark_lines(read(spark, source_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with only the kept lines in their texts.

    A document that loses all its lines repeats others entirely and goes;
    null, empty and blank texts stay as they are. ``n_chars``, if there is
    such a column, follows the new text.
    """
    gone = mark_lines(docs).filter("not kept").groupBy(F.col("doc_id").alias("edited_doc_id")).agg(F.collect_set("line_no").alias("gone_lines"))
    joined = docs.join(gone, docs["doc_id"] == gone["edited_doc_id"], "left")
    rest = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("gone_lines", at))
    joined = joined.withColumn("text", F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
    joined = joined.filter(F.col("gone_lines").isNull() | (F.trim(F.translate("text", "\n", " ")) != ""))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("gone_lines").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)
