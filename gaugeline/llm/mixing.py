"""Mix sources to target weights by min-cost flow, repeating documents where a source is short.

Documents are grouped by the set of sources they belong to.  Each group sends
words to the sources that want them; repeating a group's words costs more
with every repetition, so the flow of least cost spreads repetitions evenly
and prefers fresh text wherever sources overlap.  The graph has one node per
group and source, so it is solved on Spark's driver; documents themselves are
picked by Spark.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

MAX_GROUPS = 50_000
BUCKETS = 1024
LONG_SHARE = 100  # a document of more than one part in so many of its group's words is placed by size


def share_out(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, most: float) -> dict[str | None, float]:
    """Split ``total`` over the sources by weight, with no share above ``most`` times the source's size.

    What a full source cannot take is shared again among the others.
    """
    targets, open_sources, left = {}, {s for s in sizes if sizes[s] > 0 and weights[s] > 0}, float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > most * sizes[s]}
        if not full:
            targets.update({s: unit * weights[s] for s in open_sources})
            break
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def cheapest_flow(groups: Mapping[int, tuple[int, list[str | None]]], targets: Mapping[str | None, float], repeats: int) -> dict[tuple[int, str | None], int]:
    """Words that each group sends to each source: all targets met as far as possible, at least cost.

    ``groups`` gives each group's words and its sources.  The k-th use of a
    group's words costs k.  Successive shortest paths with potentials.
    """
    source_nodes = {s: len(groups) + 1 + i for i, s in enumerate(targets)}
    group_nodes = {g: 1 + i for i, g in enumerate(groups)}
    start, end = 0, len(groups) + len(targets) + 1
    arcs: list[list[int]] = []  # to, room, cost
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def arc(a: int, b: int, room: int, cost: int) -> int:
        out[a].append(len(arcs))
        arcs.append([b, room, cost])
        out[b].append(len(arcs))
        arcs.append([a, 0, -cost])
        return len(arcs) - 2

    routes = {}
    for g, (size, sources) in groups.items():
        for k in range(repeats):
            arc(start, group_nodes[g], size, k + 1)
        for s in sources:
            if s in source_nodes:
                routes[g, s] = arc(group_nodes[g], source_nodes[s], size * repeats, 0)
    for s, want in targets.items():
        arc(source_nodes[s], end, round(want), 0)
    potential = [0] * (end + 1)
    while True:
        best, via = [math.inf] * (end + 1), [-1] * (end + 1)
        best[start], queue = 0, [(0, start)]
        while queue:
            cost, a = heapq.heappop(queue)
            if cost > best[a]:
                continue
            for i in out[a]:
                b, room, price = arcs[i]
                new = cost + price + potential[a] - potential[b]
                if room and new < best[b]:
                    best[b], via[b] = new, i
                    heapq.heappush(queue, (new, b))
        if via[end] < 0:
            return {k: arcs[i ^ 1][1] for k, i in routes.items() if arcs[i ^ 1][1]}
        far = max(x for x in best if x < math.inf)
        potential = [p + min(b, far) for p, b in zip(potential, best, strict=True)]
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        room = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= room
            arcs[i ^ 1][1] += room


def count_words(text: str) -> Column:
    """Words of a text column: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def long_ones_placed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` of each long document set: before all others if it fits what its group has to fill, else after them.

    A group has under LONG_SHARE long documents; the longest is tried first.
    """
    sized = rows.join(F.broadcast(plan.select("group", "total", "wanted")), "group")
    long = F.col("size") * LONG_SHARE > F.col("total")
    names = [c for c in rows.columns if c not in ("group", "bucket")]
    found = sized.where(long).groupBy("group", (F.col("wanted") % F.col("total")).alias("room")).agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("size", "turn", *(c for c in names if c not in ("size", "turn")))))).alias("docs"))
    fits = F.expr("""aggregate(docs, struct(room as room, cast(array() as array<boolean>) as fits),
        (a, d) -> struct(if(d.size <= a.room, a.room - d.size, a.room) as room, concat(a.fits, array(d.size <= a.room)) as fits), a -> a.fits)""")
    placed = found.select("group", F.explode(F.arrays_zip("docs", fits.alias("fits"))).alias("x")).select(
        "group", *(F.col("x.docs")[c].alias(c) for c in names), F.when(F.col("x.fits"), -1).otherwise(BUCKETS).cast("long").alias("bucket"))
    return sized.where(~long).select(rows.columns).unionByName(placed)


def mix_to_targets(docs: DataFrame, targets: Mapping[str | None, float], repeats: int = 2, seed: int = 0) -> DataFrame:
    """``(doc_id, sources, size, copies, taken, mixed_as)`` for every row of ``docs`` (doc_id, sources, size).

    ``sources`` is an array of the sources that hold the document, ``size`` its
    words.  ``copies`` says how often the mix holds the document, at most
    ``repeats`` times, ``taken`` is copies times size, and ``mixed_as`` names
    the source that the first copy counts for.  Which documents are repeated or
    left out depends only on doc_id, size and ``seed``, so reruns agree: long
    documents that fit are placed first, the others fill the rest.  A null size
    counts as 0; an empty or null array belongs to no source and is not taken.
    Each group's taken words differ from what the flow gives it by less than a
    document.  More than 50,000 different sets of sources raise an error.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))).alias("sources"),
                       F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    found = rows.groupBy("sources").agg(F.sum("size").alias("n")).limit(MAX_GROUPS + 1).collect()
    if len(found) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} different sets of sources")
    found.sort(key=lambda r: [(s is None, s or "") for s in r.sources])
    flow = cheapest_flow({i: (r.n, r.sources) for i, r in enumerate(found)}, targets, repeats)
    plan = [(r.sources, r.n, sum(parts := [flow.get((i, s), 0) for s in r.sources]), r.sources, parts) for i, r in enumerate(found)]
    plan = docs.sparkSession.createDataFrame(plan, T.StructType.fromDDL("sources array<string>, total long, wanted long, names array<string>, parts array<long>"))
    key = F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})
    plan = plan.select(F.xxhash64(key).alias("group"), "total", "wanted", "names", "parts")
    rows = rows.select("*", F.xxhash64(key).alias("group"), F.xxhash64("doc_id", F.lit(seed)).alias("turn"))
    rows = rows.withColumn("bucket", F.shiftrightunsigned("turn", 64 - BUCKETS.bit_length() + 1))

    rows = long_ones_placed(rows, plan)

    # A document's place in the seeded order of its group, in words: buckets before its own, then its place in the bucket.
    buckets = rows.groupBy("group", "bucket").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("group", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("group", "bucket").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(buckets, ["group", "bucket"]).join(F.broadcast(plan), "group")
              .withColumn("middle", F.col("before") + F.col("inside") + F.col("size") / 2))
    # The k-th copy of a document stands (k - 1) * total words further on; the copies before the wanted amount are taken.
    copies = F.when((F.col("size") > 0) & (F.col("middle") < F.col("wanted")),
                    F.least(F.lit(repeats), F.floor((F.col("wanted") - F.col("middle")) / F.col("total")) + 1)).otherwise(0)
    placed = placed.withColumn("copies", copies.cast("int"))

    # One more or one less copy of the document whose size is nearest to what is missing or too much closes the gap.
    gaps = (placed.groupBy("group", "wanted").agg(F.sum(F.col("copies") * F.col("size")).alias("n"))
            .select("group", (F.col("wanted") - F.col("n")).alias("gap")).where("gap <> 0"))
    able = placed.join(F.broadcast(gaps), "group").where(F.when(F.col("gap") > 0, F.col("copies") < repeats).otherwise(F.col("copies") > 0))
    miss = F.abs(F.abs("gap") - F.col("size"))
    closing = (able.where(miss < F.abs("gap")).groupBy("group", F.signum("gap").cast("int").alias("change"))
               .agg(F.min_by("doc_id", F.struct(miss, "turn", "doc_id")).alias("changed")))
    change = F.when(F.col("doc_id") == F.col("changed"), F.col("change")).otherwise(0)
    taken = placed.join(F.broadcast(closing), "group", "left").withColumn("copies", F.col("copies") + change)
    ends = F.expr("transform(parts, (p, i) -> aggregate(slice(parts, 1, i + 1), 0L, (a, x) -> a + x))")
    place = F.coalesce(F.array_position(F.transform(ends, lambda e: F.col("middle") < e), True), F.lit(0))
    return taken.select("doc_id", "sources", "size", "copies", (F.col("copies") * F.col("size")).alias("taken"),
                        F.when(F.col("copies") > 0, F.get("names", F.greatest(place, F.lit(1)).cast("int") - 1)).alias("mixed_as"))
