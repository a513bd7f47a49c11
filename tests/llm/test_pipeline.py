"""The corpus pipeline end to end on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(8)

    def prose(words: int) -> str:
        return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words))

    good, shared, question = prose(120), prose(60), prose(15)
    rows = [
        (1, good), (2, good + " end"), (3, prose(100) + " " + shared), (4, shared + " " + prose(100)),
        (5, prose(80) + " " + question + " " + prose(80)), (6, "too short"), (7, None),
    ]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 3, 4, 5}
    assert found[1].text == good and question not in found[5].text
    assert shared not in found[3].text and shared not in found[4].text
    assert all(row.tokens for row in found.values())
