"""Exact search for the vectors with the largest inner products, with buckets by length.

Candidates are grouped by vector length and dealt into blocks.  Each query
starts from a score that its k-th best match reaches at least, found among the
longest candidates.  Divided by the lengths, that score becomes a cosine that
a candidate must reach within a bucket.  If even a parallel vector could not
reach it, the bucket is skipped; if the cosine is high, candidates are first
sifted by single coordinates; otherwise by length alone.  What remains is
multiplied out exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.common import materialize

K = 10
BLOCK = 4096  # candidates in a block
QUERY_BLOCK = 2048
LENGTH_STEP = 1.1  # lengths within a bucket differ by this factor at most
HIGH_COSINE = 0.8  # from here on, coordinates prune better than lengths
EXACT = 2.0**53  # sums of whole numbers below this are exact in double precision


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exact within 64 bits."""
    if not len(queries) or not len(candidates):
        return np.zeros((len(queries), len(candidates)), np.int64)
    bound = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    if bound < EXACT:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    return queries @ candidates.T


def rows(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists as rows of a matrix, filled up with zeros."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def best_of_block(q: np.ndarray, floor: np.ndarray, c: np.ndarray, q_ids: np.ndarray, c_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, candidate id, score)`` of up to ``k`` best candidates per query that reach the query's ``floor``."""
    q_length, c_length = np.linalg.norm(q.astype(float), axis=1), np.linalg.norm(c.astype(float), axis=1)
    order = np.argsort(-c_length, kind="stable")
    c, c_ids, c_length = c[order], c_ids[order], c_length[order]
    longest = c_length[0] if len(c) else 0.0
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(q_length * longest > 0, floor / (q_length * longest), np.where(floor > 0, np.inf, -np.inf))
    out = []
    open_queries = np.flatnonzero(cosine <= 1 + 1e-9)
    high = cosine[open_queries] >= HIGH_COSINE
    for i in open_queries[high]:
        # |q/|q| - c/|c||^2 <= 2 - 2 cos bounds how far any one coordinate may lie apart
        f = int(np.abs(q[i]).argmax())
        least = floor[i] / (q_length[i] * c_length)
        gap = np.sqrt(np.maximum(2 - 2 * np.minimum(least, 1), 0)) + 1e-9
        keep = np.flatnonzero((np.abs(c[:, f] / c_length - q[i, f] / q_length[i]) <= gap) & (least <= 1 + 1e-9))
        out.append(_top(np.array([i]), products(q[i:i + 1], c[keep]), keep, floor, k, c_ids))
    low = open_queries[~high]
    for start in range(0, len(low), 256):
        some = low[start:start + 256]
        # candidates lie in order of length; those too short for every query here are cut off
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(floor[some] > 0, floor[some] / q_length[some], 0).min()
        stop = int(np.searchsorted(-c_length, -needed * (1 - 1e-9), side="right"))
        out.append(_top(some, products(q[some], c[:stop]), np.arange(stop), floor, k, c_ids))
    if not out:
        return (np.zeros(0, np.int64),) * 3
    i, ids, scores = (np.concatenate(x) for x in zip(*out, strict=True))
    return q_ids[i], ids, scores


def _top(some: np.ndarray, scores: np.ndarray, at: np.ndarray, floor: np.ndarray, k: int, c_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows' best ``k`` scores with all ties of the last, so that smaller ids can still win."""
    if scores.shape[1] > k:
        least = np.maximum(np.partition(scores, scores.shape[1] - k, axis=1)[:, -k], floor[some])
    else:
        least = floor[some]
    i, j = np.nonzero(scores >= least[:, None])
    return some[i], c_ids[at[j]], scores[i, j]


def top_products(vectors: DataFrame, is_query: Column, folder: str, k: int = K) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products with all other rows.

    ``vectors`` has vec_id and ``v``, an array of longs.  Rows where ``is_query``
    holds are queries, and every row is a candidate except for the query's own
    id.  Ties go to the smaller vec_id.  A query with fewer candidates gets
    them all.  Null or empty vectors and rows without an id take no part.
    Missing components of shorter vectors count as 0; of rows that repeat an id,
    the one with the larger product counts.  Scores must fit 64 bits.
    """
    usable = vectors.where("vec_id is not null and size(v) > 0").select(
        F.col("vec_id").cast("long").alias("id"), "v", is_query.alias("query"),
        F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("length"))
    usable = materialize(usable, f"{folder}/vectors")
    width, count, queries_count = usable.agg(F.max(F.size("v")), F.count("*"), F.count_if("query")).first()
    pad = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("v")))
    usable = usable.select("id", pad.alias("v"), "query", "length")

    # candidates: buckets by length, each dealt into blocks of bounded size
    bucket = F.when(F.col("length") > 0, F.floor(F.log("length") / float(np.log(LENGTH_STEP)))).otherwise(-1)
    candidates = usable.select("id", "v", "length", bucket.alias("bucket"))
    sizes = candidates.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.max("length").alias("longest"))
    blocks = sizes.select("bucket", "longest", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "blocks")
    candidates = candidates.join(sizes.select("bucket", "blocks"), "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))

    # a first floor for every query, from at most one block of the longest candidates
    longest = usable.orderBy(F.desc("length"), "id").limit(BLOCK).select("id", "v").toPandas()
    sample_ids, sample = longest["id"].to_numpy(np.int64), np.array(longest["v"].tolist(), np.int64).reshape(len(longest), width or 0)

    def first_floor(batches):
        for batch in batches:
            q, ids = rows(pa.chunked_array([batch.column("v")])), batch.column("id").to_numpy()
            out = np.full(len(ids), np.iinfo(np.int64).min)
            for start in range(0, len(ids), 256):
                scores = products(q[start:start + 256], sample).copy()
                scores[ids[start:start + 256, None] == sample_ids] = np.iinfo(np.int64).min
                distinct = len(np.unique(sample_ids)) > k  # the query's own row may be among them
                if distinct and len(np.unique(sample_ids)) == len(sample_ids):
                    out[start:start + 256] = np.partition(scores, len(sample_ids) - k, axis=1)[:, -k]
            yield pa.record_batch([batch.column("id"), batch.column("v"), batch.column("length"), pa.array(out)], names=["id", "v", "length", "floor"])

    queries = usable.where("query").select("id", "v", "length").mapInArrow(first_floor, "id long, v array<long>, length double, floor long")
    groups = max(1, -(-(queries_count or 0) // QUERY_BLOCK))
    queries = materialize(queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))), f"{folder}/queries")
    # each block of queries meets each block of candidates that can hold a match for one of them
    reach = queries.groupBy("group").agg(F.min(F.when(F.col("floor") > 0, F.col("floor") / F.col("length")).otherwise(0)).alias("needed"))
    meetings = materialize(reach.join(blocks, F.col("longest") * (1 + 1e-9) >= F.col("needed")).select("group", "bucket", "block"), f"{folder}/meetings")
    left = queries.join(meetings, "group").select("group", "bucket", "block", "id", "v", "floor")
    right = candidates.join(meetings, ["bucket", "block"]).select("group", "bucket", "block", "id", "v")

    def meet(q: pa.Table, c: pa.Table) -> pa.Table:
        found = best_of_block(rows(q.column("v")), q.column("floor").to_numpy(), rows(c.column("v")),
                              q.column("id").to_numpy(), c.column("id").to_numpy(), k + 1) if q.num_rows and c.num_rows else (np.zeros(0, np.int64),) * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    key = ["group", "bucket", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(meet, "query_id long, vec_id long, score long")
    found = found.where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
