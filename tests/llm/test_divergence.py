"""Source divergence against a plain computation over all terms and sources."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest

from wellcast.llm import divergence

LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain(rows: list[tuple], least_docs: int, top: int) -> set[tuple]:
    """Every source, peer and kept term compared one by one."""
    rows = [(text or "", lang or "", source or "") for text, lang, source in rows]
    result = set()
    for lang in {r[1] for r in rows}:
        docs, counts = Counter(), {source: Counter() for _, other, source in rows if other == lang}
        for text, other, source in rows:
            if other == lang:
                terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text.translate(LOWER))
                docs.update(set(terms))
                counts[source].update(terms)
        kept = [t for t, n in docs.items() if n >= least_docs]

        def share(found: Counter, kept=kept) -> dict[str, int]:
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def gap(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        shares = {source: share(found) for source, found in counts.items()}
        whole = share(sum(counts.values(), Counter()))
        for source, p in shares.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), other.encode()) for other, q in shares.items() if other != source]
            terms = [(-gap(p[t], whole[t]), t.encode()) for t in kept if counts[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["the", "The", "river", "Élan", "élan", "x", "naïve", "a1b", "漢字", "well-known", "rare", "İ"]
    made = [(" ".join(draw.choices(words, k=draw.randint(0, 30))), lang, f"s{int(draw.expovariate(0.5))}") for lang, _ in product(["en", "de", None], range(25))]
    odd = [(None, "en", "no text"), ("", "en", None), ("once only", "fr", "one"), ("never twice", "fr", "two"), ("the the", "en", "s0"), ("the the", "en", "s0")]
    return [*made, *odd, ("river " * 20_000, "en", "long")]


@pytest.mark.parametrize("block", [1 << 19, 7])
def test_equals_plain_computation(spark, rows, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block)
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = divergence.audit(documents, least_docs=3, top_terms=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(rows, 3, 4)


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
