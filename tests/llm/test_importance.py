"""Importance resampling against a plain recount. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

from snapdelta.llm import importance
from snapdelta.llm.ranking import with_position

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = [
    (1, "The Tide turns, THE tide turns; " * 9),
    (2, "La marée monte à Ouessant. " * 12),
    (3, None),
    (4, ""),
    (5, "--- ... !!!"),
    (6, "12 ÉCOLES\nÉCOLES 12 " * 3000),  # a very long text; É isn't ASCII and stays a capital
    (7, "one two"),
    *[(n, f"ship {n % 5} sails from harbour {n % 7} " * 5) for n in range(10, 70)],
]
TARGET = ["the tide turns", None, "harbour 3"]


def runs(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in found]


def expected(texts, target) -> list[tuple]:
    corpus, wanted, hashed = [0] * 10_000, [0] * 10_000, {i: runs(t) for i, t in texts}
    for counts, parts in ((corpus, [b for _, b in hashed.values()]), (wanted, [runs(t)[1] for t in target])):
        for bucket in (b for part in parts for b in part):
            counts[bucket] += 1
    whole = (sum(corpus) + 10_000), (sum(wanted) + 10_000)
    gains = [math.floor(1000 * math.log((t + 1) * whole[0] / ((s + 1) * whole[1]))) for s, t in zip(corpus, wanted)]
    scores = {}
    for i, (_, buckets) in hashed.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        scores[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    eligible = sorted((i for i, (n, _) in hashed.items() if n >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: n for n, i in enumerate(eligible[: 5 * len(eligible) // 100], 1)}
    return sorted((i, *scores[i], ranks.get(i)) for i in hashed)


def test_scores_and_ranks_match_a_recount(spark):
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in TEXTS], "doc_id long, text string, score int, runs string")
    found = importance.resample(documents, spark.createDataFrame([(t,) for t in TARGET], "text string"))
    assert sorted(map(tuple, found.collect())) == expected(TEXTS, TARGET)


def test_texts_like_the_target_are_drawn_more_often(spark):
    words = [("sea storm wave foam", "desk file form stamp")[n % 10 > 0] for n in range(2000)]
    documents = spark.createDataFrame([(n, f"{w} " * 6) for n, w in enumerate(words)], "doc_id long, text string")
    drawn = importance.resample(documents, spark.createDataFrame([("sea storm wave foam " * 50,)], "text string")).where("rank is not null")
    ids = [r["doc_id"] for r in drawn.collect()]
    assert len(ids) == 100
    assert all(i % 10 == 0 for i in ids)


def test_empty_tables_and_rows_without_ids(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (1, None)], "doc_id long, text string")
    assert importance.resample(nothing, nothing).collect() == []
    assert [r["n_features"] for r in importance.resample(some, nothing).orderBy("doc_id").collect()] == [117, 117, 0]


def test_positions_run_over_all_partitions(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 as seven")
    found = with_position(rows, [rows["seven"].desc(), rows["id"].asc()]).orderBy("position").collect()
    assert [r["position"] for r in found] == list(range(1, 5001))
    assert [(r["id"], r["seven"]) for r in found] == sorted(((i, i % 7) for i in range(5000)), key=lambda r: (-r[1], r[0]))
