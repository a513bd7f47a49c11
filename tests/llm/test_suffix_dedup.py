"""Repeated passages against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from reelhouse.llm.suffix_dedup import remove_repeats, repeats_digest
from reelhouse.llm.suffixes import repeated_starts, suffix_array

LENGTH = 200


@given(st.lists(st.sampled_from(b"\x00ab\xff"), max_size=80).map(bytes))
def test_suffix_array_is_sorted(data):
    assert suffix_array(data, len(data) + 1).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_repeated_starts():
    assert repeated_starts(b"xabcyabcz", np.arange(7), 3).tolist() == [1, 5]
    assert repeated_starts(b"aaaaa", np.arange(3), 3).tolist() == [0, 1, 2]


def made_up_texts() -> list[str | None]:
    """Random letters with shared passages, near copies, short cycles and boundary cases."""
    rng = random.Random(3)

    def letters(n: int) -> str:
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passage, other = letters(420), letters(230)
    texts: list[str | None] = [None, "", "short", "short", letters(199), letters(200)]
    texts += [letters(rng.randint(0, 300)) + passage + letters(rng.randint(0, 300)) for _ in range(12)]
    texts += [letters(50) + other[:150] + letters(40) for _ in range(4)]
    texts += [letters(90) + other + other + letters(10), "ab cd. " * 80, "x" * 900, letters(3000)]
    long = letters(5000)
    texts += [long, long, long[:2500] + "ZZ" + long[2500:], long[:1000] + "".join(c + "Q" * (i % 150 == 0) for i, c in enumerate(long))]
    return texts


def brute_force(texts):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\x01" * LENGTH
        kept = bytes(c for c, g in zip(d, gone) if not g)
        runs = sum(1 for i in range(len(d)) if gone[i] and (i == 0 or not gone[i - 1]))
        out.append((len(d), len(d) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
    return out


def test_digest_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i // 2, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = [tuple(row) for row in repeats_digest(docs.repartition(4)).collect()]
    expected = [(i // 2, *row[:4]) for i, row in enumerate(brute_force(texts))]
    assert sorted(found) == sorted(expected)
    assert any(row[2] for row in found) and any(not row[2] for row in found)


def test_passages_are_removed(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(
        [(i, text, "kept", i) for i, text in enumerate(texts)], "doc_id long, text string, repeats string, row long"
    )
    cleaned = remove_repeats(docs)
    assert cleaned.columns == docs.columns
    rows = {row.doc_id: row for row in cleaned.collect()}
    for i, (text, (_, _, _, _, kept)) in enumerate(zip(texts, brute_force(texts))):
        assert rows[i].text == (None if text is None else kept.decode(errors="ignore"))
        assert (rows[i].repeats, rows[i].row) == ("kept", i)


def test_empty_table(spark):
    assert repeats_digest(spark.createDataFrame([], "doc_id long, text string")).collect() == []
