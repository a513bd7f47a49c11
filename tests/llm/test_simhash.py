"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash

from reelhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups

WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def made_up_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base = rng.choices(WORDS, k=300)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(120):  # near copies of one text: one to five words changed
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((1000 - i, " ".join(words)))
    rows += [(2000 + i, " ".join(rng.choices(WORDS, k=rng.randint(1, 60)))) for i in range(150)]
    rows += [(7, None), (8, ""), (9, " \n\t"), (10, "One"), (11, "one"), (11, "one"), (None, "one"), (None, "alone here")]
    return rows


def brute_force_groups(rows):
    prints = [plain_fingerprint(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                parent[root(i)] = root(j)
    return prints, [root(i) for i in range(len(rows))]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    prints, roots = brute_force_groups(rows)
    smallest = {r: min((d for (d, _), q in zip(rows, roots) if q == r and d is not None), default=None) for r in roots}
    expected = sorted((str(d), p, str(smallest[r])) for (d, _), p, r in zip(rows, prints, roots))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), r.simhash % (1 << 64), str(r.component_id)) for r in found) == expected


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows()
    _, roots = brute_force_groups(rows)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, simhash int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert len(kept) == len(set(roots)) and {r.simhash for r in kept} == {1}
    ids = {r.doc_id for r in kept}
    assert {7, 10} <= ids and not {8, 9, 11} & ids


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []
    assert drop_near_duplicates(docs).collect() == []
