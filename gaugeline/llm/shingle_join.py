"""Exact Jaccard join of documents on their word shingles, with PartEnum signatures.

Two documents whose sets are at least ``percent`` % alike differ in few
shingles.  The shingle domain is dealt into partitions; a document gets one
signature for each enumerated subset of partitions, here of size one, which
hashes all its shingles there.  With more partitions than possible
differences, some partition is the same in both documents, so similar
documents always share a signature.  The number of partitions follows the
size band of the documents; one near the lower end of a band also gets the
signatures of the band below.

Only as many non-empty partitions are used as the differences allow, plus
some to spare, so similar documents share several signatures, and a pair that
shares fewer needs no look.  Sets too small to fill that many partitions also
get signatures of single shingles.

Shared signatures only nominate pairs; every pair is verified on whole sets.
The first pass verifies each document against one other of its bucket, which
joins a group of copies of any size in linear work.  The second pass compares
documents with a few others in some of the buckets, which joins most of a group
whose texts all differ a little.  The third pass compares all documents of a
bucket that are still apart, so no pair is missed.
Signatures that very many such documents share (a common passage) are left
out there for documents that have enough others to meet all their partners,
and a 512-bit sketch rules out most unlike pairs within the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .components import connected_components
from .repeated_keys import part_count, repeated_keys
from .word_hashes import as_texts, mixed, shingle_sets, slices

WIDTH, PERCENT = 5, 75
SPARE, SPARE_SHARE = 16, 16  # signatures to spare: 16, and one more for every 16 shingles
ENOUGH = 4  # signatures that similar documents still share when crowded ones are left out, and one more for every
ENOUGH_SHARE = 32  # shingles of what the smaller set has at least
HOT = 64  # groups still apart in one bucket
EARLY = 16  # one in so many buckets is looked at before the others
PARTNERS = 256  # about so many others of such a bucket, chosen by a hash, are compared with each of its documents
FIRST_BAND, BAND = 32, 4  # largest set of the first size band; each band reaches so many times further
CELLS = 512


def signatures(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(set, signature)``: the signatures of each set.

    A band has as many partitions as its largest sets have shingles.
    """
    sizes = np.diff(offsets)
    wanted = sizes * (100 - percent) // percent + 1 + SPARE + sizes // SPARE_SHARE
    band = np.maximum(np.ceil(np.log(np.maximum(sizes, 1) / FIRST_BAND) / np.log(BAND) - 1e-9), 0).astype(np.int64)
    below = (band > 0) & (sizes * percent <= 100 * FIRST_BAND * BAND ** np.maximum(band - 1, 0))
    complete = sizes > 0
    found = []
    for chosen, bands in ((sizes > 0, band), (below, band - 1)):
        sets = np.flatnonzero(chosen)
        if not len(sets):
            continue
        count = FIRST_BAND * BAND ** bands[sets]
        n = sizes[sets]
        which = np.repeat(np.arange(len(sets)), n)
        h = hashes[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[sets], n)]
        # the high half of a hash picks the partition, so sorted hashes are in partition order
        cell = ((h >> np.uint64(32)) * count[which].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        new = np.ones(len(h), dtype=bool)
        new[1:] = (cell[1:] != cell[:-1]) | (which[1:] != which[:-1])
        at = np.flatnonzero(new)
        sums = np.add.reduceat(mixed(h), at)
        owner = which[at]
        filled = np.bincount(owner, minlength=len(sets))
        turn = np.arange(len(at)) - (np.cumsum(filled) - filled)[owner]
        use = turn < wanted[sets][owner]
        tag = (bands[sets][owner[use]] * 2**40 + cell[at[use]]).astype(np.uint64)
        found.append((sets[owner[use]], mixed(sums[use] + mixed(tag))))
        complete[sets] &= filled >= wanted[sets]
    small = np.flatnonzero((sizes > 0) & ~complete)
    if len(small):
        n = np.minimum(sizes, wanted)[small]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[small], n)
        found.append((np.repeat(small, n), mixed(hashes[at] ^ np.uint64(0x5851F42D4C957F2D))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sets, keys = (np.concatenate(x) for x in zip(*found, strict=True))
    return sets, keys


def sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of bits per set: whether an odd number of its shingles fall into each cell.

    Two sets differ in at least as many shingles as their bits differ.
    """
    n = len(offsets) - 1
    cell = np.repeat(np.arange(n), np.diff(offsets)) * CELLS + (hashes & np.uint64(CELLS - 1)).astype(np.int64)
    odd = np.bincount(cell, minlength=n * CELLS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Per row of ``texts`` (id, text): the set's size, its 128-bit print and its sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_texts(batch.column("text"))
            for start, stop in slices(column):
                hashes, offsets = shingle_sets(column[start:stop], width)
                bits = pa.FixedSizeListArray.from_arrays(pa.array(sketches(hashes, offsets)), CELLS // 64)
                prints = []
                for seed in (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes ^ np.uint64(seed)), dtype=np.uint64)])
                    prints.append((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64))
                yield pa.record_batch([batch.column("id")[start:stop], pa.array(np.diff(offsets)), *map(pa.array, prints), bits.cast(pa.list_(pa.int64()))],
                                      names=["id", "size", "print", "print2", "sketch"])

    return texts.mapInArrow(describe, "id long, size long, print long, print2 long, sketch array<long>")


def shingle_arrays(texts: DataFrame, width: int) -> DataFrame:
    """The shingle set of each row of ``texts`` (id, text) as an array column ``shingles``."""

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_texts(batch.column("text"))
            for start, stop in slices(column):
                hashes, offsets = shingle_sets(column[start:stop], width)
                sets = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([batch.column("id")[start:stop], sets], names=["id", "shingles"])

    return texts.mapInArrow(arrays, "id long, shingles array<long>")


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose whole shingle sets are at least ``percent`` % alike."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = shingle_arrays(texts.join(named, "id", "left_semi"), width)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b"))


def _with_first_copy(sets: DataFrame, folder: str) -> DataFrame:
    """``sets`` and a column ``doc``: the least id among equal sets.

    Only sets with copies are looked up.  They are written first, so that this
    join deals out its own rows and Spark can split those of one set with very
    many copies; straight after the aggregate they would all be in one task.
    """
    same = ["size", "print", "print2"]
    copied = materialize(sets.groupBy(*same).agg(F.min("id").alias("doc"), F.count("*").alias("n")).where("n > 1").drop("n"), folder)
    return sets.join(copied, same, "left").withColumn("doc", F.coalesce("doc", "id"))


def shingle_components(docs: DataFrame, folder: str, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (doc_id, text).

    Documents are linked when ``100 * intersection >= percent * union`` of
    their distinct ``width``-word shingles; a document of fewer words has its
    whole word sequence as its one shingle.  ``component_id`` is the least
    doc_id that links lead to.  Documents with null or wordless text have no
    links, nor have rows without an id, whose component is null.  Rows that
    repeat an id count as one document of the largest set among them.  Other
    columns are ignored.  Intermediate tables are written under ``folder``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    every = materialize(describe_sets(texts, width), f"{folder}/sets")
    usable = every.where("size > 0 and id is not null").groupBy("id").agg(
        F.max(F.struct("size", "print", "print2", "sketch")).alias("s")).select("id", "s.*")
    known = materialize(_with_first_copy(usable, f"{folder}/copies").select("id", "doc", "size", "sketch"), f"{folder}/documents")

    def make(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, offsets = shingle_sets(column, width)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes), dtype=np.uint64)])
        _, first = np.unique(sums[offsets[1:]] - sums[offsets[:-1]], return_index=True)  # one of equal sets speaks for all
        sets, keys = signatures(hashes, offsets, percent)
        told = np.isin(sets, first)
        return sets[told], keys[told], np.zeros(int(told.sum()), np.int32)

    shared = materialize(repeated_keys(texts.where("id is not null"), make, part_count(docs, "text"))
                         .select("key", "id", "first_id").where("id <> first_id"), f"{folder}/shared")

    def possible(x: str, y: str) -> Column:
        """Whether sizes and sketches allow the two sets to be alike."""
        differ = "+".join(f"bit_count({x}sketch[{i}] ^ {y}sketch[{i}])" for i in range(CELLS // 64))
        return F.expr(f"100 * least({x}size, {y}size) >= {percent} * greatest({x}size, {y}size)"
                      f" and {100 + percent} * ({differ}) <= {100 - percent} * ({x}size + {y}size)")

    def enough(n: str, *sizes: str) -> Column:
        return F.expr(f"{n} >= least({ENOUGH} + floor({percent} * greatest({', '.join(sizes)}) / {100 * ENOUGH_SHARE}), ceil({percent} * greatest({', '.join(sizes)}) / 100))")

    # one representative stands for all documents with the same set
    met = materialize(shared.groupBy("id", "first_id").agg(F.count("*").alias("n")), f"{folder}/met")
    first = known.select(F.col("id").alias("first_id"), F.col("doc").alias("b"), F.col("size").alias("b_size"), F.col("sketch").alias("b_sketch"))
    pairs = (met.join(known, "id").join(first, "first_id").where("doc <> b").where(possible("", "b_")).where(enough("n", "size", "b_size"))
             .select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct())
    hits = met.select("id", "n").union(met.select("first_id", "n")).groupBy("id").agg(F.sum("n").alias("n"))
    nominated = (hits.join(known, "id").groupBy("doc", "size").agg(F.sum("n").alias("n"))
                 .where(enough("n", "size", "0")).select(F.col("doc").alias("id")))
    bodies = materialize(texts.join(nominated, "id", "left_semi"), f"{folder}/texts")
    links = materialize(verified(materialize(pairs, f"{folder}/pairs"), bodies, width, percent), f"{folder}/links")
    near = materialize(_with_component(known, connected_components(links, f"{folder}/near")), f"{folder}/grouped")

    # documents that share a bucket but are still apart
    other = near.select(F.col("id").alias("first_id"), F.col("component").alias("other"))
    apart = met.join(near.select("id", "component"), "id").join(other, "first_id").where("component <> other").select("id", "first_id")
    buckets = shared.join(apart, ["id", "first_id"], "left_semi").select("key").distinct()
    mixed_rows = shared.join(buckets, "key", "left_semi")
    placed = near.select("id", "doc", "component", "size")
    members = materialize(mixed_rows.select("key", "id").union(mixed_rows.select("key", F.col("first_id").alias("id"))).distinct()
                          .join(placed, "id").select("key", "doc", "component", "size").distinct(), f"{folder}/members")
    crowded = (members.select("key", "component").distinct().groupBy("key").agg(F.count("*").alias("n"))
               .where(F.col("n") > HOT).select("key", F.lit(True).alias("hot")))
    # a partner may have a smaller set, down to percent %, and so fewer signatures to spare
    spare = F.expr(f"if({percent} * size < 100 * ({1 + SPARE} + size / {SPARE_SHARE}), 0,"
                   f" {SPARE - ENOUGH} + floor({percent} * size / {100 * ENOUGH_SHARE}))")
    flagged = members.join(crowded, "key", "left")
    needs = (flagged.groupBy("doc", "size").agg(F.count("*").alias("n"), F.count("hot").alias("hot_n"))
             .select("doc", (F.col("hot_n") > spare).alias("needy"), enough("n", "size", "0").alias("able")).where("able"))
    sketched = near.where("id = doc").select("doc", "sketch")
    kept = materialize(flagged.join(needs, "doc").where("hot is null or needy").select("key", "doc", "component", "size")
                       .join(sketched, "doc"), f"{folder}/compared")

    def compared(rows: DataFrame, only: str = "true") -> DataFrame:
        """Pairs of documents from different groups that may be alike, and the number of buckets they share."""
        x, y = rows.alias("x"), rows.alias("y")
        return (x.join(y, F.expr(f"x.key = y.key and x.component < y.component and {only}") & possible("x.", "y."))
                .groupBy(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
                .agg(F.count("*").alias("n"), F.max(F.greatest("x.size", "y.size")).alias("size")))

    # documents with many edits may be far from the first of their group, yet near others.  These share very many
    # buckets, so a few partners for each in a few buckets join most of them before all pairs are compared
    few = kept.where(F.pmod("key", F.lit(EARLY)) == 0)
    large = materialize(few.groupBy("key").agg(F.count("*").alias("docs")).where(f"docs > {PARTNERS}"), f"{folder}/large")
    few = materialize(few.join(large, "key", "left").fillna(1, "docs"), f"{folder}/few")
    tries = compared(few, f"pmod(xxhash64(x.doc, y.doc), 1000000) * x.docs < {PARTNERS} * 1000000").select("a", "b")
    near = materialize(_bridged(near, verified(materialize(tries, f"{folder}/tries"), bodies, width, percent), f"{folder}/second"), f"{folder}/regrouped")

    kept = kept.drop("component").join(near.where("id = doc").select("doc", "component"), "doc")
    split = kept.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
    kept = materialize(kept.join(split, "key", "left_semi"), f"{folder}/last")
    more = compared(kept).where(enough("n", "size", "0")).select("a", "b")
    final = _bridged(near, verified(materialize(more, f"{folder}/more-pairs"), bodies, width, percent), f"{folder}/third")
    return every.join(final.select("id", F.col("component").alias("component_id")), "id", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _bridged(near: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``near`` with the components that ``links`` join made one."""
    ends = near.select(F.col("id").alias("a"), F.col("component").alias("ca")), near.select(F.col("id").alias("b"), F.col("component").alias("cb"))
    bridges = links.join(ends[0], "a").join(ends[1], "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    last = connected_components(bridges, folder).select(F.col("node").alias("component"), F.col("component").alias("least"))
    return near.join(last, "component", "left").withColumn("component", F.coalesce("least", "component")).drop("least")


def _with_component(known: DataFrame, components: DataFrame) -> DataFrame:
    found = components.select(F.col("node").alias("doc"), "component")
    return known.join(found, "doc", "left").select("id", "doc", "size", "sketch", F.coalesce("component", "doc").alias("component"))
