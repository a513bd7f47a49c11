"""Results equal scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from reelhouse.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id bigint, text string, item int"
ITEMS = "item_id string, text string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, _ in docs]
    sizes = [sum(held.values()) for _, held in counts]
    n_docs, n_terms = sum(size > 0 for size in sizes), sum(sizes)
    holders = Counter(term for _, held in counts for term in held)
    found = []
    for item_id, text in items:
        scored = []
        for (doc_id, held), size in zip(counts, sizes):
            score = 0
            for term in set(terms(text)) & set(held):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                length = 10 + 90 * size * n_docs // n_terms
                score += weight * (10**9 * held[term] // (1000 * held[term] + 8 * length))
            if score:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        found += [(item_id, i + 1, doc_id, -score) for i, (score, _, _, doc_id) in enumerate(sorted(scored)[:k])]
    return found


def made_up(n_docs: int, n_items: int) -> tuple[list[tuple], list[tuple]]:
    """Random words, the first ones far more often than the others, with many copies of one text."""
    rng = random.Random(5)
    words = [f"{chr(97 + i % 26)}{i}é" if i % 3 else f"W{i}" for i in range(400)]

    def text(n: int) -> str:
        return ", ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 40, 300])), 0) for i in range(n_docs)]
    docs += [(n_docs + i, docs[3][1], 0) for i in range(n_docs // 3)]
    docs += [(None, docs[3][1], 0), (None, None, 0), (7, "", 0), (8, "!?", 0), (9, docs[1][1], 0), (9, docs[1][1], 0), (10, "w0 " * 20000, 0)]
    items = [(f"i{i}", text(rng.randint(1, 30))) for i in range(n_items)]
    return docs, items + [("none", None), (None, "W0 w0"), ("unknown", "xyzzy"), items[0], ("long", docs[3][1])]


@pytest.mark.parametrize("block_terms", [20_000, 150])
def test_equals_scoring_all_pairs(spark, block_terms):
    docs, items = made_up(600, 90)
    table = spark.createDataFrame(docs, DOCUMENTS).repartition(3)
    found = ranked_search(table, spark.createDataFrame(items, ITEMS), k=5, block_terms=block_terms).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, brute_force(docs, items, 5)))


@pytest.mark.parametrize("docs, items", [([], [("a", "b")]), ([(1, "b", 0)], []), ([(1, None, 0)], [("a", "b")])])
def test_nothing_to_find(spark, docs, items):
    assert ranked_search(spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(items, ITEMS)).collect() == []
