"""Near-duplicate embeddings, found by counting how often their projections fall close together."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.components import connected_components
from snapdelta.sources.tables import read_table
from snapdelta.sources.workspace import scratch

LEAST_COSINE = 0.93
PROJECTIONS = 32
#: Half the width of a query's window, in standard deviations of the projected distance of a pair at the least cosine.
WINDOW = 1.5
#: Probability that a pair at the least cosine collides often enough to be verified.
RECALL = 0.999
#: Blocks further apart than this on the sorted projection, in the same unit, aren't compared.
SORTED_WINDOW = 4.5
BLOCK = 512
SEED = 7


def least_collisions(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that a pair at the least cosine still reaches with probability ``recall``."""
    hit = math.erf(window / math.sqrt(2))
    reached, count = 0.0, projections + 1
    while reached < recall:
        count -= 1
        reached += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
    return count


def directions(size: int) -> np.ndarray:
    """Random directions to project vectors of ``size`` components on; the same ones in every task."""
    return np.random.default_rng([SEED, size]).standard_normal((size, PROJECTIONS))


def close_pairs(a: np.ndarray, b: np.ndarray, least_cosine: float = LEAST_COSINE) -> np.ndarray:
    """Which rows of ``a`` and ``b``, unit vectors, collide often enough and then prove to be that similar."""
    width = WINDOW * math.sqrt(2 - 2 * least_cosine)
    onto = directions(a.shape[1])
    pa_, pb = (a @ onto).astype(np.float32), (b @ onto).astype(np.float32)
    collisions = np.zeros((len(a), len(b)), np.uint8)
    for n in range(PROJECTIONS):
        collisions += np.abs(pa_[:, n, None] - pb[None, :, n]) <= width
    found = collisions >= least_collisions()
    rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    if len(rows):
        found[np.ix_(rows, columns)] &= a[rows] @ b[columns].T >= least_cosine
    return found


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few pairs of node numbers that connect what the symmetric matrix ``linked`` connects."""
    names = np.arange(len(linked))
    while True:
        least = np.minimum(names, np.where(linked, names[None, :], len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == names).all():
            return [(n, int(name)) for n, name in enumerate(names) if n != name]
        names = least


def _blocks(classes: DataFrame) -> DataFrame:
    """Distinct vectors in blocks that lie next to each other on the first projection."""

    def project(batches):
        for batch in batches:
            vectors = [np.asarray(x, np.float64) for x in batch.column("embedding").to_pylist()]
            first = [float(x @ directions(len(x))[:, 0] / np.linalg.norm(x)) for x in vectors]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first, pa.float64())], names=[*batch.schema.names, "at"])

    def gather(batches):
        part, block, group, rows = TaskContext.get().partitionId(), 0, None, []

        def full():
            ids, counts, vectors, at = zip(*rows)
            packed = np.asarray(vectors, "<f8").tobytes()
            return pa.RecordBatch.from_pylist([{"label": group[0], "size": group[1], "block": (part << 32) + block, "low": at[0], "high": at[-1], "ids": ids, "counts": counts, "vectors": packed}], schema)

        for batch in batches:
            for row in batch.to_pylist():
                if rows and (group != (row["label"], row["size"]) or len(rows) == BLOCK):
                    yield full()
                    block, rows = block + 1, []
                group = row["label"], row["size"]
                rows.append((row["first_id"], row["n"], row["embedding"], row["at"]))
        if rows:
            yield full()

    schema = pa.schema({"label": pa.int64(), "size": pa.int32(), "block": pa.int64(), "low": pa.float64(), "high": pa.float64(), "ids": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "vectors": pa.binary()})
    given = "label long, size int, embedding array<double>, first_id long, n long"
    projected = classes.select("label", F.size("embedding").alias("size"), "embedding", "first_id", "n").mapInArrow(project, f"{given}, at double")
    ordered = projected.repartitionByRange("label", "size", "at").sortWithinPartitions("label", "size", "at")
    return ordered.mapInArrow(gather, "label long, size int, block long, low double, high double, ids array<long>, counts array<long>, vectors binary")


def _compare(pairs: DataFrame, least_cosine: float) -> DataFrame:
    """Links between the blocks of each pair: how many each vector has, and few links that connect the same vectors."""

    def unit(packed: bytes, size: int) -> np.ndarray:
        vectors = np.frombuffer(packed, "<f8").reshape(-1, size)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def compare(batches):
        for batch in batches:
            found: list[tuple[int, int, int | None]] = []
            for row in (batch.slice(n, 1).to_pylist()[0] for n in range(batch.num_rows)):
                same = row["block_a"] == row["block_b"]
                linked = close_pairs(unit(row["vectors_a"], row["size"]), unit(row["vectors_b"], row["size"]), least_cosine)
                if same:
                    np.fill_diagonal(linked, False)
                    ids, whole = row["ids_a"], linked
                else:
                    ids, n = [*row["ids_a"], *row["ids_b"]], len(row["ids_a"])
                    whole = np.zeros((len(ids), len(ids)), bool)
                    whole[:n, n:], whole[n:, :n] = linked, linked.T
                if not linked.any():
                    continue
                counts = np.asarray(row["counts_a"] if same else [*row["counts_a"], *row["counts_b"]], np.int64)
                found += [(ids[n], total, None) for n, total in enumerate((whole @ counts).tolist()) if total]
                found += [(ids[a], 0, ids[b]) for a, b in spanning_links(whole)]
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["id", "n_links", "other"])

    return pairs.mapInArrow(compare, "id long, n_links long, other long")


def link_embeddings(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors(vec_id, embedding, label)``.

    Vectors of the same label link at a cosine of ``least_cosine`` or more. Equal
    vectors are one node with a count, so copies are never paired with each other. A
    component is named by its smallest ``vec_id``, whose row alone is ``kept``. Vectors
    that are NULL, empty or zero, hold NULL or non-finite components, or have no
    label link with nothing. Vectors of unequal length don't link either.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    usable = F.exists(value, lambda x: x != 0) & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(usable & F.col("label").isNotNull(), F.lit(False))
    digest = [F.when(usable, F.xxhash64(F.lit(n), value)).alias(f"digest_{n}") for n in (0, 1)]
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), *digest, value.alias("embedding"))
    key = ["label", "digest_0", "digest_1"]
    staged = scratch(spark, "vector-classes")
    own.where("digest_0 is not null").groupBy(*key).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.first("embedding").alias("embedding")).write.parquet(staged)
    classes = spark.read.parquet(staged)

    stored = scratch(spark, "vector-blocks")
    _blocks(classes).write.parquet(stored)
    blocks = spark.read.parquet(stored)
    reach = SORTED_WINDOW * math.sqrt(2 - 2 * least_cosine)
    spans = blocks.select("label", "size", "block", "low", "high")
    a, b = spans.alias("a"), spans.alias("b")
    near = (F.col("a.low") <= F.col("b.high") + reach) & (F.col("b.low") <= F.col("a.high") + reach)
    met = a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size")) & (F.col("a.block") <= F.col("b.block")) & near)
    met = met.select("a.size", F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b"))
    for side in "ab":
        data = blocks.select(*[F.col(x).alias(f"{x}_{side}") for x in ("block", "ids", "counts", "vectors")])
        met = met.join(data, f"block_{side}")
    results = scratch(spark, "vector-links")
    _compare(met, least_cosine).write.parquet(results)
    found = spark.read.parquet(results)

    components = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    named = classes.join(links, F.col("first_id") == F.col("id"), "left").join(components, F.col("first_id") == F.col("node"), "left")
    named = named.select(*key, (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    joined = own.drop("embedding").join(named, key, "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicates among all embeddings."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))
