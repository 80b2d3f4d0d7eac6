"""The whole pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_texts_once_and_drops_short_ones(spark, tmp_path):
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(120)) for _ in range(6)]
    rows = [(n, text, "en") for n, text in enumerate(texts)]
    rows += [(10, texts[0], "en"), (11, "too short", "en"), (12, None, None), (13, "", "en")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (11, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row["doc_id"] for row in packed) == list(range(6))


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    draw = random.Random(6)
    a, b, c = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(120)) for _ in range(3))
    rows = [(7, a), (3, a), (3, a), (None, a), (None, b), (None, b), (5, c)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((row["text"], row["doc_id"]) for row in kept) == sorted([(a, 3), (b, None), (c, 5)])
