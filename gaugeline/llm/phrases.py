"""Mine frequent phrases by dynamic itemset counting, and rank collocations among them.

The texts are dealt into shards, which are scanned in turn, again and again.
Single words are counted from the first scan on.  A longer phrase starts being
counted in the scan after both phrases that it holds but for its last and its
first word have reached the threshold, and stops after one full cycle, when it
has met every shard once.  So lengths overlap: pairs are counted while words
still are, and few scans serve late starters alone.

Tasks know which phrases have reached the threshold, and when, from a table of
fixed size with one byte for each hash value, of which they are sent the set ones.  Two phrases may share a byte;
the rarer one's extensions are then counted as well, for a full cycle like all
others, so every count kept is exact.

Counts are kept by hash.  The wording of frequent phrases is looked up in the
end, in portions of the texts that grow: common phrases turn up in the first
small one, and later portions give only wordings that are still missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.common import materialize
from .key_filters import key_filter, may_hold
from .word_hashes import LOWER, as_texts, mixed, slices, words

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = BREAKS.copy()
GAPS[[0x20, 0x09]] = True

LEAST, LONGEST, SHARDS = 30, 4, 4
TABLE_BITS = 24  # one byte for each of 2**24 hash values: 16 MB
NEVER = 255
TALLY_KEYS = 1 << 21
LEAST_PARTS, PART_BYTES = 8, 16 << 20  # counts are dealt into one part for every 16 MB of text
COUNTS = "part int, active boolean, keys binary, starts binary, counts binary, reached binary"
RANK_DEALS = 64
TURNS, PORTIONS = 64, ((0, 1), (1, 10), (10, 64))  # wordings are looked up in 1, then 9, then 54 of 64 parts of the texts
SHARE, PER_CENT = 2_000_000, 80


def sparse(since: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table's set entries, which is what tasks are sent."""
    places = np.flatnonzero(since < NEVER).astype(np.uint32)
    return places, since[places]


def dense(entries: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    since = np.full(1 << TABLE_BITS, NEVER, dtype=np.uint8)
    since[entries[0]] = entries[1]
    return since


def place(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - TABLE_BITS)


def phrase_keys(hashes: np.ndarray, pieces: np.ndarray, since: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(length, at, keys, starts)`` of the phrases that may be counted by now; ``at`` is the first word's place.

    ``since`` names the scan in which a key reached the threshold.  The lowest
    three bits of a key hold the phrase's length.
    """
    at, keys, starts = np.arange(len(hashes)), tagged(hashes, 1), np.zeros(len(hashes), dtype=np.uint8)
    yield 1, at, keys, starts
    for length in range(2, longest + 1):
        reached = np.full(len(hashes) + 1, NEVER, dtype=np.uint8)
        reached[at] = since[place(keys)]
        both = np.maximum(reached[at], reached[at + 1])
        ready = both < NEVER
        if length == 2:
            ready[ready] = pieces[at[ready]] == pieces[at[ready] + 1]
        at, keys = at[ready], tagged(keys[ready] + hashes[at[ready] + length - 1] * np.uint64(0xD6E8FEB86659FD93), length)
        starts = both[ready] + np.uint8(1)
        yield length, at, keys, starts


def tagged(keys: np.ndarray, length: int) -> np.ndarray:
    return mixed(keys) & ~np.uint64(7) | np.uint64(length - 1)


def read_words(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """``(first row, end row, hashes, pieces, starts, ends, texts)`` for some texts of a batch at a time.

    A word's hash depends on the language.  Words of one piece have the same number in ``pieces``.
    """
    texts = as_texts(batch.column("text"))
    per_row = batch.column("lang_hash").to_numpy().view(np.uint64)
    for start, stop in slices(texts):
        some = texts[start:stop]
        hashes, offsets, begins, ends = words(some, GAPS)
        bounds = np.frombuffer(some.buffers()[1], dtype=np.int64)[some.offset:some.offset + len(some) + 1]
        data = np.frombuffer(some.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
        row = np.repeat(np.arange(len(some)), np.diff(offsets))
        pieces = np.cumsum(BREAKS[data])[begins] + row if len(begins) else row
        yield start, stop, mixed(hashes + per_row[start:stop][row] * np.uint64(3)), pieces, begins, ends, some


def summed(keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per key, in key order, with its counts added up."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1))) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], starts[order][first], np.add.reduceat(counts[order], first) if len(first) else counts


def count_shard(texts: DataFrame, step: int, shards: int, longest: int, parts: int, table) -> DataFrame:
    """Occurrences in one shard of every phrase that is being counted in scan ``step``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list) -> pa.RecordBatch:
            keys, starts, counts = summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
            cuts = np.searchsorted(keys, [np.uint64((p << 64) // parts) for p in range(parts)] + [np.uint64(2**64 - 1)])
            cuts[-1] = len(keys)
            rows = [(p, True, keys[a:b].tobytes(), starts[a:b].tobytes(), counts[a:b].tobytes(), None)
                    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
            return pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                   names=["part", "active", "keys", "starts", "counts", "reached"])

        held, size, since = [], 0, dense(table.value)
        for batch in batches:
            for _, _, hashes, pieces, *_ in read_words(batch):
                for _, _, keys, starts in phrase_keys(hashes, pieces, since, longest):
                    now = step < starts.astype(np.int64) + shards
                    if now.any():
                        held.append(summed(keys[now], starts[now], np.ones(int(now.sum()), dtype=np.int64)))
                        size += len(held[-1][0])
                if size > TALLY_KEYS:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    return texts.mapInArrow(scan, COUNTS)


def add_up(counts: DataFrame, step: int, shards: int, least: int, longest: int) -> DataFrame:
    """Counts so far: phrases still being counted (active), and those done that reached the threshold."""

    def merge(group: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(x.as_buffer() for x in group.column(name).combine_chunks()), dtype=kind)

        keys, starts, counts = summed(joined("keys", np.uint64), joined("starts", np.uint8), joined("counts", np.int64))
        active = step + 1 < starts.astype(np.int64) + shards
        frequent = counts >= least
        extends = (keys & np.uint64(7)) < longest - 1
        rows = []
        for state, chosen in ((True, active), (False, ~active & frequent)):
            reached = np.unique(place(keys[chosen & frequent & extends])).astype(np.uint32).tobytes()
            rows.append((group.column("part")[0].as_py(), state, keys[chosen].tobytes(), starts[chosen].tobytes(), counts[chosen].tobytes(), reached))
        kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=group.column_names)

    return counts.groupBy("part").applyInArrow(merge, COUNTS)


def describe(texts: DataFrame, longest: int, table, sought) -> DataFrame:
    """``(key, lang, phrase, words)``: the wording of each phrase whose key ``sought`` may hold, from any task that met it.

    Rows without a phrase hold the number of words of a language.
    """
    schema = "key long, lang string, phrase string, words long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, since = np.zeros(0, dtype=np.uint64), dense(table.value)
        for batch in batches:
            langs = batch.column("lang")
            for start, stop, hashes, pieces, begins, ends, some in read_words(batch):
                row = np.searchsorted(np.cumsum(_word_counts(some, begins)), np.arange(len(begins)), side="right")
                data = _lowered(some)
                rows = [(None, name, None, n) for name, n in _per_language(langs[start:stop], row)]
                for length, at, keys, _ in phrase_keys(hashes, pieces, since, longest):
                    wanted = may_hold(sought.value, keys)
                    keys, first = np.unique(keys[wanted], return_index=True)
                    new = ~np.isin(keys, seen, assume_unique=True)
                    for key, i in zip(keys[new].view(np.int64).tolist(), at[wanted][first[new]].tolist(), strict=True):
                        text = b" ".join(data[begins[j]:ends[j]] for j in range(i, i + length)).decode()
                        rows.append((key, langs[start + int(row[i])].as_py(), text, None))
                    seen = np.union1d(seen, keys[new])
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
                    yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          names=["key", "lang", "phrase", "words"])

    return texts.mapInArrow(scan, schema)


def _lowered(texts: pa.Array) -> bytes:
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    return LOWER.astype(np.uint8)[data].tobytes()


def _word_counts(texts: pa.Array, begins: np.ndarray) -> np.ndarray:
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.diff(np.searchsorted(begins, bounds - bounds[0]))


def _per_language(langs: pa.Array, row: np.ndarray) -> list[tuple[str, int]]:
    counts = pa.table({"lang": langs, "n": np.bincount(row, minlength=len(langs))}).group_by("lang").aggregate([("n", "sum")])
    return [(r["lang"], r["n_sum"]) for r in counts.to_pylist() if r["n_sum"]]


def frequent_phrases(docs: DataFrame, folder: str, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """``(lang, phrase, length, f)`` for every phrase of up to ``longest`` words with at least ``least`` occurrences.

    A row of length 0 holds the number of all words of its language.
    """
    spark = docs.sparkSession
    dealt = (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                         F.monotonically_increasing_id().alias("row"))
             .select("lang", F.xxhash64("lang").alias("lang_hash"), "text", F.expr(f"cast(pmod(row div {shards}, {TURNS}) as int)").alias("turn"),
                     F.expr(f"cast(pmod(row, {shards}) as int)").alias("shard")))
    dealt.write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, lang_hash long, text string, turn int, shard int").parquet(f"{folder}/texts")
    parts = max(LEAST_PARTS, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1)
    since = np.full(1 << TABLE_BITS, NEVER, dtype=np.uint8)
    step, last_change, state, done = 0, 0, None, []
    while step <= last_change + shards:
        table = spark.sparkContext.broadcast(sparse(since))
        counts = count_shard(texts.where(F.col("shard") == step % shards).select("lang_hash", "text"), step, shards, longest, parts, table)
        state = materialize(add_up(counts if state is None else state.unionByName(counts), step, shards, least, longest), f"{folder}/scan-{step}")
        for row in state.select("reached").toLocalIterator():
            places = np.frombuffer(row.reached, dtype=np.uint32)
            new = places[since[places] == NEVER]
            since[new] = step
            if len(new):
                last_change = step
        done.append(state.where("not active").select("keys", "counts"))
        state = state.where("active")
        table.destroy()
        step += 1
    counted = done[0]
    for more in done[1:]:
        counted = counted.union(more)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts"), strict=True):
                yield pa.record_batch([pa.array(np.frombuffer(x.as_buffer(), dtype=np.int64)) for x in (keys, counts)], names=["key", "f"])

    counted = materialize(counted.mapInArrow(unpack, "key long, f long"), f"{folder}/counts")
    table, missing, wording = spark.sparkContext.broadcast(sparse(since)), counted.select("key"), None
    for first, end in PORTIONS:
        sought = spark.sparkContext.broadcast(key_filter(missing, "key"))
        portion = texts.where((F.col("turn") >= first) & (F.col("turn") < end)).select("lang", "lang_hash", "text")
        met = materialize(describe(portion, longest, table, sought), f"{folder}/wording-{first}")
        missing = missing.join(met.select("key"), "key", "left_anti")
        wording = met if wording is None else wording.union(met)
    phrases = wording.where("phrase is not null").groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
    length = (F.col("key").bitwiseAND(F.lit(7)) + 1).cast("int")
    found = counted.join(phrases, "key").select("lang", "phrase", length.alias("length"), "f")
    totals = wording.where("phrase is null").groupBy("lang").agg(F.sum("words").alias("f"))
    return materialize(found.unionByName(totals.select("lang", F.lit("").alias("phrase"), F.lit(0).alias("length"), "f")), f"{folder}/phrases")


def first_words(phrase: str, k) -> F.Column:
    return F.substring_index(phrase, " ", k)


def last_words(phrase: str, k) -> F.Column:
    return F.substring_index(phrase, " ", -k)


def collocations(docs: DataFrame, folder: str, top: int = 2000, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has the columns ``lang`` and ``text``; others are ignored.  Texts
    count in lower case (A-Z only) and are split at ``.,;:!?`` and line ends
    into pieces, and these at blanks and tabs into words.  A null text is
    empty, a null ``lang`` counts as ``und``, and an empty table gives no rows.

    A candidate has 2 to ``longest`` words and ``a >= least`` occurrences.  Cut
    in two, its parts occur l and r times, and the cut's score is
    2,000,000 a / (l + r), rounded down; the cut of the lowest score counts.  A
    candidate goes if a longer one that holds it occurs at least 80 % as often.
    """
    phrases = frequent_phrases(docs, folder, least, longest, shards)
    part = phrases.where("length > 0").select("lang", "phrase", "f")
    candidates = phrases.where("length > 1").withColumnRenamed("f", "a")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumns({"_left": F.expr("substring_index(phrase, ' ', k)"), "_right": F.expr("substring_index(phrase, ' ', k - length)")})
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(part.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr(f"cast(cast({SHARE} as decimal(10, 0)) * cast(a as decimal(19, 0)) as decimal(38, 0)) div cast(l + r as decimal(20, 0))").alias("score")
    scored = (cuts.select("lang", "phrase", "a", "k", "l", "r", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.expr("explode(flatten(transform(sequence(2, length - 1), w -> transform(sequence(1, length - w + 1), i -> "
                   "concat_ws(' ', slice(split(phrase, ' '), i, w))))))")
    within = (candidates.where("length > 2").select("lang", F.col("a").alias("f"), inner.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (scored.join(within, ["lang", "phrase"], "left")
            .where(F.expr(f"longer is null or cast(100 as decimal(3, 0)) * cast(longer as decimal(19, 0)) < cast({PER_CENT} as decimal(3, 0)) * cast(a as decimal(19, 0))"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = kept.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(RANK_DEALS)))
    for keys in (["lang", "deal"], ["lang"]):  # the best of every deal first, so that no task ranks a whole language
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("length = 0").select("lang", F.col("f").alias("n"))
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
