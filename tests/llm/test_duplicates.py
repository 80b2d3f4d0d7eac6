"""Near-duplicates and repeated passages, against comparing all pairs of a few made-up rows."""

from __future__ import annotations

import random

import numpy as np

from snapdelta.llm.components import closer_stars, connected_components
from snapdelta.llm.embedding_links import link_embeddings
from snapdelta.llm.simhash import close_fingerprints, fingerprint, near_duplicates


def _components(ids, linked):
    names = {x: x for x in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and names[a] != names[b]:
                    names[a] = names[b] = min(names[a], names[b])
                    changed = True
    return names


def test_components_of_chains_and_loose_ends(spark):
    links = [(n + 1, n) for n in range(10, 30)] + [(5, 5), (None, 3), (40, 41), (41, 40), (40, 41)]
    found = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 10 for n in range(11, 31)} | {41: 40}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_components_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    texts: list[str | None] = [None, "", "one", "ONE", "two words"]
    for _ in range(12):
        text = rng.choices(words, k=300)
        texts.append(" ".join(text))
        for _ in range(3):
            text[rng.randrange(300)] = rng.choice(words)
            texts.append("\n".join(text))
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {n: fingerprint((text or "").encode()) for n, text in enumerate(texts)}
    expected = _components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {row["doc_id"]: (int(row["fingerprint"], 16), row["component_id"]) for row in found} == {n: (prints[n], expected[n]) for n in prints}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_are_not_sent_through_the_driver(spark, tmp_path):
    spark.range(100).selectExpr("id as fingerprint", "id as first_id").write.parquet(str(tmp_path / "classes"))
    links = close_fingerprints(spark.read.parquet(str(tmp_path / "classes")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_are_not_sent_through_the_driver(spark, tmp_path):
    spark.range(1, 100).selectExpr("id as a", "id - 1 as b").write.parquet(str(tmp_path / "links"))
    spark.range(100).selectExpr("id as doc_id", "string(id) as text").write.parquet(str(tmp_path / "documents"))
    for table in (closer_stars(spark.read.parquet(str(tmp_path / "links"))), near_duplicates(spark.read.parquet(str(tmp_path / "documents")))):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((5, 16))
    vectors = [(centres[n % 5] + 0.12 * rng.standard_normal(16)).tolist() for n in range(60)]
    rows = [(n, vector, n % 2) for n, vector in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [None] * 16, 1), (93, [float("nan")] * 16, 1), (94, vectors[0], None), (95, [], 1), (96, vectors[0][:8], 0)]
    found = {row["vec_id"]: row for row in link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {n: (np.array(vector) / np.linalg.norm(vector), label) for n, vector, label in rows}
    linked = lambda a, b: a != b and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.93
    expected = _components(list(unit), linked)
    for n in unit:
        assert (found[n]["n_links"], found[n]["component_id"]) == (sum(linked(n, other) for other in unit), expected[n])
    for n, _, _ in odd:
        assert (found[n]["n_links"], found[n]["component_id"], found[n]["kept"]) == (0, n, True)
