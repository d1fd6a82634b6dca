"""Near-duplicate vectors: random-hyperplane hashing, exact cosine check, connected components.

The signs of a vector's products with random planes are its code in a table.
Vectors with the same code in any table are compared exactly.  The length of
the codes follows the number of vectors, so that buckets keep their size as a
table grows, and the number of tables follows from the length, so that a pair
just at the threshold is missed at most once in ``1 / MISS`` cases.  Pairs of
higher cosine are missed far less often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .components import connected_components

COSINE = 0.9
MISS = 0.002
BUCKET = 256  # vectors in an average bucket
TILE = 1024  # vectors of one bucket that a task compares with as many others
SEED = 20_240_229


def usable_vectors(vectors: DataFrame, zero: bool = False) -> DataFrame:
    """``(id, v)`` of the rows whose vector is neither null nor empty and has only finite components; ``zero`` keeps null vectors' zero kin."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select(F.col("vec_id").cast("long").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & (F.size(v) > 0) & F.coalesce(fine, F.lit(False)))
    return good if zero else good.where(F.exists("v", lambda x: x != 0))


def table_count(bits: int, cosine: float, miss: float) -> int:
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(miss) / math.log1p(-agree)))


def unit_rows(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of length 1, in double precision."""
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def hash_vectors(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """One row per vector and table: (id, n, v, turn, code, codes), where ``codes`` holds the codes of all tables."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for width in np.unique(sizes):
                some = batch.filter(pa.array(sizes == width))
                if width not in planes:
                    planes[width] = np.random.default_rng([SEED, int(width)]).standard_normal((int(width), tables * bits))
                signs = (unit_rows(some.column("v")) @ planes[width] > 0).reshape(-1, tables, bits)
                code = signs @ (1 << np.arange(bits, dtype=np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(code) + 1, dtype=np.int32) * tables), pa.array(code.ravel()))
                yield pa.record_batch([*some.columns, lists], names=["id", "n", "v", "codes"])

    return vectors.mapInArrow(codes, "id long, n long, v array<double>, codes array<long>").select(
        "id", "n", "v", "codes", F.posexplode("codes").alias("turn", "code"))


def vector_near_duplicates(vectors: DataFrame, folder: str, cosine: float = COSINE, miss: float = MISS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (vec_id, embedding).

    Vectors whose cosine, in double precision, is ``cosine`` or more are linked.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    least vec_id that links lead to, and ``kept`` marks that one.  Vectors that
    are null, empty, zero or hold null or non-finite components have no links,
    nor have vectors of different lengths with each other.  Rows without an id
    have no links and a null component.  Rows that repeat an id count as
    vectors of their own, linked under the same id.  Intermediate tables are
    written under ``folder``.
    """
    # copies of a vector are compared once and counted
    usable = usable_vectors(vectors)
    unique = materialize(usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("n")).select("id", "n", "v"), f"{folder}/unique")
    total = unique.count()
    bits = max(1, math.ceil(math.log2(max(total, 1) / BUCKET)))
    tables = table_count(bits, cosine, miss)
    hashed = hash_vectors(unique, bits, tables).withColumn("width", F.size("v"))
    key = ["turn", "code", "width"]
    # a crowded bucket is dealt into tiles, and each pair of tiles is compared by a task of its own
    counts = hash_vectors(unique, bits, tables).groupBy("turn", "code", F.size("v").alias("width")).agg(F.count("*").alias("total"))
    tiles = F.ceil(F.col("total") / TILE).cast("int")
    dealt = (hashed.join(counts.where("total > 1"), key).withColumn("tiles", tiles)
             .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select(*key, "id", "n", "v", "codes", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, n, tile = (group.column(c).to_numpy() for c in ("id", "n", "tile"))
        turn, crossing = group.column("turn")[0].as_py(), group.column("low")[0] != group.column("high")[0]
        x = unit_rows(group.column("v").combine_chunks())
        codes = group.column("codes").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :turn]
        links, edges = np.zeros(len(ids), np.int64), []
        for start in range(0, len(ids), 256):
            near = x[start:start + 256] @ x.T >= cosine
            a, b = np.nonzero(near)
            a = a + start
            new = (a < b) & ((tile[a] != tile[b]) if crossing else True)
            a, b = a[new], b[new]
            for c in range(0, len(a), 100_000):  # a pair counts in the first table where its codes agree
                i, j = a[c:c + 100_000], b[c:c + 100_000]
                fresh = ~(codes[i] == codes[j]).any(axis=1)
                i, j = i[fresh], j[fresh]
                links += np.bincount(i, n[j], len(ids)).astype(np.int64) + np.bincount(j, n[i], len(ids)).astype(np.int64)
                edges.append((i, j))
        i, j = (np.concatenate(e) for e in zip(*edges, strict=True)) if edges else (np.zeros(0, np.int64),) * 2
        root = np.arange(len(ids))
        while len(i):  # links within a group shrink to one per vector
            least = root.copy()
            np.minimum.at(least, i, root[j])
            np.minimum.at(least, j, root[i])
            if (least == root).all():
                break
            root = least
        some = links > 0
        return pa.table({"id": ids[some], "n_links": links[some], "root": ids[root[some]]})

    found = materialize(dealt.groupBy(*key, "low", "high").applyInArrow(compare, "id long, n_links long, root long"), f"{folder}/links")
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).distinct(), f"{folder}/near")
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    known = (unique.join(links, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
             .select("v", "n", F.coalesce("n_links", F.lit(0)).alias("others"), F.coalesce("component", "id").alias("component")))
    linked = (usable.join(known, "v").groupBy("id").agg(F.max(F.col("others") + F.col("n") - 1).alias("n_links"), F.min("component").alias("component")))
    return (vectors.select(F.col("vec_id").cast("long").alias("id")).join(linked, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))
