"""Benchmark hits against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reelhouse.llm.decontaminate import contamination_digest, remove_benchmark, with_benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def made_up_tables():
    rng = random.Random(11)
    vocabulary = [f"wörd{i}" for i in range(30)] + ["Alpha", "beta2"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 11, 40])))) for i in range(25)]
    items += [(3, items[3][1]), (100, items[3][1]), (None, items[5][1]), (101, None), (102, "?!"), (103, "single")]
    docs = [(1, None), (2, ""), (3, "-- !"), (4, "A SINGLE, word")]
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 80))
        if i % 2:
            at, passage = rng.randrange(len(words)), rng.choice(items[:25])[1].upper().replace(" ", rng.choice([" ", ", ", "\n"]))
            words[at:at] = [passage]
        docs.append((10 + i // 2, " ".join(words) + "."))
    return docs, items


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(words), len(hit), len(found), digest, bool(hit)))
    return out


def test_digest_equals_brute_force(spark):
    docs, items = made_up_tables()
    found = contamination_digest(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, items))


@pytest.mark.parametrize("block_windows", [7, 10_000])
def test_blocks_change_nothing(spark, block_windows):
    docs, items = made_up_tables()
    corpus = spark.createDataFrame(docs[:20], "doc_id long, text string")
    benchmark = spark.createDataFrame(items[:4], "item_id long, text string")
    found = with_benchmark_hits(corpus, benchmark, block_windows=block_windows).select("doc_id", "hits.*").collect()
    expected = brute_force(docs[:20], items[:4])
    hit = [(r.doc_id, r.n_words, sum(s.last - s.first for s in r.spans), len(r["items"])) for r in found]
    assert sorted(hit) == sorted(row[:4] for row in expected)


def test_removal(spark):
    passage = "one two three four five six seven eight nine ten"
    rest = " ".join(f"own{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, f"{rest}. {passage.upper()}! {rest}", "x"), (2, f"{passage} end", "x"), (3, rest, "x"), (4, None, "x")],
        "doc_id long, text string, hits string",
    )
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    cleaned = remove_benchmark(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert sorted(map(tuple, cleaned.collect())) == [(1, f"{rest}. ! {rest}", "x"), (3, rest, "x"), (4, None, "x")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination_digest(docs, none).collect()] == [False]
    assert contamination_digest(docs.limit(0), none).collect() == []
