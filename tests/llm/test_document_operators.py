"""Document operators against brute force and public tokenizer libraries, with odd rows."""

from __future__ import annotations

import base64
import os
import random
import re
import string
import sys
import time
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer

from wellcast.llm import bpe, common, decontamination, language, language_model, lines, near_duplicates, neighbours, pieces, quality, token_store, toxicity

WORDS = "the river rose after rain and wells near town kept their level while gauges up north sent late data from old fields".split()
LONG = " ".join(random.Random(1).choices(WORDS, k=30_000))


def prose(seed: int, n: int) -> list[str]:
    """Made-up words, so that texts of different seeds share none."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=7)) for _ in range(n)]


ODD_TEXTS = [None, "", "  \n ", "a", "Grün und schön – 漢字 😀\n\nzwei  Zeilen\n", LONG, "one line\none line", "one line\none line"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a null id, a repeated row and columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1.0, True) for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "x", 1.0, True), (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, score double, kept boolean")


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


def test_transducer_encodes_like_the_library(ranks):
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(ranks)
    draw = random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "é", "漢", "'s", "12", "tion", "the", "!!", "\x1c", "\x85", "　", "😀", "____"]
    for text in [*ODD_TEXTS, *("".join(draw.choices(parts, k=draw.randint(1, 15))) for _ in range(3000))]:
        assert np.frombuffer(encoder.ids(text), np.uint32).tolist() == library.encode_ordinary(text or "")


def test_states_of_the_transducer_are_small(ranks):
    transducer = bpe.MergeTransducer(ranks)
    words = [word.encode() for word in prose(9, 4000)]
    tracemalloc.start()
    for word in words:
        transducer.encode(word)
    transducer.pairs.clear()
    transducer.edges.clear()
    used, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert used / len(transducer.states) < 600


def test_new_words_take_few_steps(ranks):
    transducer, calls = bpe.MergeTransducer(ranks), 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    words = [word.encode() for word in prose(9, 4000)]
    before = sys.getprofile()
    sys.setprofile(count)
    try:
        for word in words:
            transducer.encode(word)
    finally:
        sys.setprofile(before)
    # Function calls for each byte, as seconds would depend on the machine.
    assert calls / sum(map(len, words)) < 15


def test_pieces_are_cut_between_visible_characters():
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choices("ab \n\x85", k=draw.randint(1, 9)))
        seen = []
        pieces.PieceCache(lambda piece, seen=seen: seen.append(piece) or piece.encode()).text(text)
        assert set(seen) == set(re.split(r"(?<=\S)(?= \S)", text))


def test_bpe_round_trip(odd, empty, ranks):
    decoded = bpe.decode(bpe.encode(odd, ranks), ranks)
    assert sorted((r.doc_id or -1, r.text) for r in decoded.collect()) == sorted((r.doc_id or -1, r.text or "") for r in odd.collect())
    assert bpe.decode(bpe.encode(empty, ranks), ranks).count() == 0


def test_stream_decoding_joins_cut_characters():
    raw = "aé漢😀".encode()
    assert "".join(bpe.decode_stream(raw[i : i + 1] for i in range(len(raw)))) == "aé漢😀"


def test_token_store_returns_what_was_written(spark, odd, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    token_store.write_store(odd, tokenizer, str(tmp_path / "store"))
    library = Tokenizer.from_file(path)
    start = 0
    stored = sorted(token_store.read_store(spark, str(tmp_path / "store")).collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id, r.text) for r in odd.collect()), key=lambda r: -1 if r[0] is None else r[0])
    assert len(stored) == len(texts)
    for row, (doc_id, text) in zip(stored, texts, strict=True):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (doc_id, start, zlib.crc32(want.tobytes()))
        start += len(want)
    token_store.write_store(empty, tokenizer, str(tmp_path / "empty"))
    assert token_store.read_store(spark, str(tmp_path / "empty")).count() == 0


def test_near_duplicates_link_by_full_sets(spark, odd, empty):
    base = prose(3, 60)
    near = [*base[:58], "other", *base[59:]]  # 53 of 61 shingles
    far = [*base[:40], *prose(4, 20)]
    rows = [(10, " ".join(base)), (11, " ".join(near).upper()), (12, " ".join(far)), (13, " ".join(base)), (14, "x y"), (15, "X\ty"), (16, ""), (17, None)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()}
    assert got == {10: (57, 10, True), 11: (57, 10, False), 12: (57, 12, True), 13: (57, 10, False), 14: (1, 14, True), 15: (1, 14, False), 16: (0, 16, True), 17: (0, 17, True)}
    assert near_duplicates.near_duplicates(odd, 4).count() == odd.count()
    assert near_duplicates.near_duplicates(empty, 4).count() == 0


def test_saved_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))

    before = shuffled()
    common.saved(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before


def test_bands_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a line of some length\nanother one"), (2, "a line of some length!")], "doc_id long, text string")
    plan = lines.meeting_lines(lines.signatures(docs))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and "Join" not in plan


def test_vectorised_similarity_equals_sets():
    draw = random.Random(8)
    ones = ["".join(draw.choices("abc ", k=draw.randint(1, 90))) for _ in range(1500)]
    others = [one[: len(one) - draw.randint(0, 9)] + "".join(draw.choices("abc ", k=draw.randint(1, 9))) for one in ones]

    def shingles(line: str) -> set[str]:
        return {line[i : i + lines.SHINGLE] for i in range(max(1, len(line) - lines.SHINGLE + 1))}

    want = [10 * len(shingles(a) & shingles(b)) >= 8 * len(shingles(a) | shingles(b)) for a, b in zip(ones, others, strict=True)]
    assert lines.similar(pd.DataFrame({"line_a": ones, "line_b": others})).tolist() == want
    assert 100 < sum(want) < 1400


def test_short_similar_lines_meet_in_a_band():
    draw = random.Random(6)
    for size, changed in ((14, 1), (22, 2), (40, 4)):
        ones = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=size)) for _ in range(5000)]
        others = [one[:-changed] + "".join(draw.choices("0123456789", k=changed)) for one in ones]
        # Ten bands of four independent values bring together 99.5 per cent of the pairs with a similarity of 0.8.
        assert (lines.band_keys(ones) == lines.band_keys(others)).any(axis=1).mean() > 0.99


def test_unlike_lines_of_a_band_are_not_compared(spark):
    draw = random.Random(12)
    ones = ["".join(draw.choices("abcdefghij", k=60)) for _ in range(40)]
    texts = [*ones, ones[0][:-4] + "----"]
    signed = lines.signatures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = lines.promising_lines(signed.selectExpr("key", "1L AS band"), signed)
    assert {r.key for r in found.collect()} == {lines.line_key(texts[0]), lines.line_key(texts[-1])}


def test_sketches_of_similar_lines_are_alike():
    draw = random.Random(13)
    ones = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(20_000)]
    others = [one[:-4] + "".join(draw.choices("0123456789", k=4)) for one in ones]
    a, b = lines.minhashes(ones), lines.minhashes(others)
    meet = (lines.mixed_bands(a) == lines.mixed_bands(b)).any(axis=1)
    different = np.bitwise_count(np.bitwise_or.reduce(lines.sketches(a) ^ lines.sketches(b), axis=1))
    assert (different[meet] > lines.MOST_DIFFERENT).mean() < 0.0005


def test_similar_lines_in_a_crowded_band_are_linked(spark, monkeypatch):
    draw = random.Random(7)
    frame = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=86))
    texts = []
    for _ in range(1500):
        part = "".join(draw.choices(string.ascii_letters + string.digits, k=14))
        texts += [f"{frame}{part}", f"{frame}{part[:-5]}-----"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Small blocks, so that a band has several.
    monkeypatch.setattr(lines, "LEFT_BLOCK", 40_000)
    monkeypatch.setattr(lines, "RIGHT_BLOCK", 100_000)
    first = {r.doc_id: r.first_doc_id for r in lines.mark_lines(docs).collect()}
    assert all(first[i] == first[i + 1] for i in range(0, len(texts), 2))
    assert len(set(first.values())) > 1000


def test_lines_keep_the_first_of_each_component(spark, odd, empty):
    one = " ".join(prose(5, 30))
    rows = [(1, f"{one}\n\nshort"), (2, f"unlike all others\n{one[:-2]}zz"), (3, f" {one} \nshort"), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.line_no): r.kept for r in lines.mark_lines(docs).collect()}
    assert got == {(1, 0): True, (1, 2): True, (2, 0): True, (2, 1): False, (3, 0): False, (3, 1): False}
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {1: f"{one}\n\nshort", 2: "unlike all others", 4: "", 5: None}
    assert lines.drop_repeated_lines(spark, odd, "").columns == odd.columns
    assert lines.mark_lines(empty).count() == 0


def test_benchmark_items_are_found_within_the_edit_budget(spark, odd, empty):
    words = prose(6, 12)
    item = " ".join(words)
    edited = item.replace(words[5], words[5][:-1] + "x").upper()
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, f"before\n{edited}"), (3, " ".join(words[:6])), (4, None), (5, "beforehand")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, item), (9, None), (10, ""), (11, "before")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_items(docs, benchmark).collect()}
    assert got == {(1, 7): 0, (1, 8): 0, (1, 11): 0, (2, 7): 1, (2, 8): 1, (2, 11): 0}
    assert decontamination.find_items(odd, benchmark).count() == 0
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_items(empty, benchmark).count() == 0


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(7)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontamination.Item(item).distance(text) == min(row)


def test_neighbours_equal_a_full_scan(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(300, 24))
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, []), (3, vectors[3].tolist())]
    coded = neighbours.codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got: dict[int, list] = {}
    for r in neighbours.nearest(coded, coded.filter("vec_id % 50 = 0 and vec_id < 300"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    signs = vectors > 0
    assert got == {q: sorted((int((signs[q] != s).sum()), i) for i, s in enumerate(signs) if i != q)[:5] for q in range(0, 300, 50)}


def test_language_model_scores_by_other_documents(spark, odd, empty):
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b c d"), (3, "z"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.score) for r in language_model.score(docs).collect()}
    # a, then b after a, then c after a b: one of five other words, then certain twice.
    assert got[1] == (3, pytest.approx(np.log10(1 / 5) / 3))
    assert got[3] == (1, pytest.approx(np.log10(0.5 / 7))) and got[4] == (0, None)
    assert language_model.score(odd).count() == odd.count()
    assert language_model.score(empty).count() == 0


def test_ngrams_of_one_length_are_shuffled_at_a_time(spark, monkeypatch):
    lengths = []

    def saved(df, purpose):
        table = common.saved(df, purpose)
        if "totals" in table.columns:
            lengths.append({r.n for r in table.collect()})
        return table

    monkeypatch.setattr(language_model, "saved", saved)
    docs = spark.createDataFrame([(1, "a b c d"), (2, "b c d")], "doc_id long, text string")
    assert language_model.score(docs).count() == 2
    assert lengths == [{1}, {2}, {3}]


def test_language_of_held_out_texts(spark, odd, empty):
    # Two made-up languages with their own letters.
    rows = [(i, " ".join(random.Random(i).choices(["abba", "cab", "baca"] if i % 2 else ["xyz", "zyx", "yyx"], k=20)), "ab" if i % 2 else "xy") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id < 40"))
    found = language.identify(docs.filter("doc_id >= 40"), model).collect()
    assert all(r.lang_pred == ("ab" if r.doc_id % 2 else "xy") and 0.9 < r.score <= 1 for r in found)
    unknown = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert unknown[0] == unknown[1] == unknown[2] == "und" and unknown[3] != "und"
    assert {r.lang_pred for r in language.identify(odd, language.fit(docs.limit(0))).collect()} == {"und"}
    assert language.identify(empty, model).count() == 0


def test_maximal_segments_equal_a_full_search():
    def recursive(scores, start):
        best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        total, _, i, j = best
        return [*recursive(scores[:i], start), (start + i, start + j, total), *recursive(scores[j:], start + j)]

    draw = random.Random(9)
    for _ in range(200):
        scores = [draw.choice([-7, -3, -2, 1, 2, 5]) + draw.random() / 100 for _ in range(draw.randint(0, 12))]
        got = [(a, b, round(s, 6)) for a, b, s in toxicity.maximal_segments(np.array(scores))]
        assert got == [(a, b, round(s, 6)) for a, b, s in recursive(scores, 0)]


def test_segment_search_takes_long_falling_texts():
    # Each token alone is a segment here; with a look at all earlier ones this would take hours.
    scores = np.tile([1.0, -1.5], 500_000)
    assert len(toxicity.maximal_segments(scores)) == 500_000


@pytest.mark.parametrize("operator", ["toxicity", "quality"])
def test_scores_of_held_out_documents(spark, odd, empty, operator):
    # Made-up insults and made-up symbol noise stand for label 1 of toxicity and 0 of quality.
    def text(i: int) -> str:
        words = random.Random(i).choices(WORDS, k=60)
        if i % 3 == 0:
            words[20:22] = ["blorgface", "snarkwit"]
            words = words if operator == "toxicity" else [w + "%%%" for w in words]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int((i % 3 == 0) == (operator == "toxicity"))) for i in range(200)], "doc_id long, label int")
    if operator == "toxicity":
        model = toxicity.fit(docs, labels)
        score, blank = (lambda rows: toxicity.score(rows, model)), toxicity.fit(docs, labels.limit(0))
        assert {r.score for r in toxicity.score(odd, blank).collect()} == {0.5}
    else:
        model = quality.fit(quality.measure(docs), labels)
        score = lambda rows: quality.score(quality.measure(rows), model)
        assert {r.score for r in quality.score(quality.measure(odd), quality.fit(quality.measure(docs), labels.limit(0))).collect()} == {0.5}
    for row in score(docs.filter("doc_id >= 200")).collect():
        assert (row.score > 0.5) == ((row.doc_id % 3 == 0) == (operator == "toxicity"))
    assert all(0 <= r.score <= 1 for r in score(odd).collect()) and score(empty).count() == 0
