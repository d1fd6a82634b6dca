"""Find the keys that occur more than once among very many 64-bit keys.

Near-duplicate search and passage search both make a key for every few words
of the corpus, and nearly all keys occur once.  Tasks send the keys packed in
arrays, dealt over ``parts`` by their value, so the shuffle moves little more
than the keys themselves and Spark handles few rows.

A frequent key never gathers in one task: each task resolves the repeats
within its own slice of the input and forwards only the first occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import as_texts, slices

PACKED = "part int, keys binary, ids binary, places binary, first_ids binary, first_places binary"
REPEATS = "key long, id long, place int, first_id long, first_place int"
TYPES = (np.uint64, np.int64, np.int32, np.int64, np.int32)
PART_BYTES = 32 << 20

#: Makes the keys of some texts: (row of the text, key, place of the key within the text).
KeyMaker = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def split_repeats(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(firsts, repeats, their_firsts)`` as positions; the first occurrence has the least (id, place)."""
    order = np.lexsort((places, ids, keys))
    new = np.ones(len(order), dtype=bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    run_start = order[np.flatnonzero(new)]
    owner = np.cumsum(new) - 1
    return run_start, order[~new], run_start[owner[~new]]


def part_count(texts: DataFrame, column: str) -> int:
    """Parts for the keys of a text column: one for every 32 MB of text, and at least the shuffle's own number."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1)


def repeated_keys(texts: DataFrame, make: KeyMaker, parts: int) -> DataFrame:
    """Every occurrence of a repeated key but its first, with a link to an earlier one.

    ``texts`` has the columns ``id`` (long, not null) and ``text``.  A row
    names a key, where it occurs, and an earlier occurrence of the same key.
    All occurrences of a key are joined by these links, and exactly one, that
    of the least (id, place), has no row of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            texts, every_id = as_texts(batch.column("text")), batch.column("id").to_numpy(zero_copy_only=False)
            for start, stop in slices(texts):
                rows, keys, places = make(texts[start:stop])
                if not len(keys):
                    continue
                ids, places = every_id[start:stop][rows], places.astype(np.int32)
                firsts, again, theirs = split_repeats(keys, ids, places)
                part = (keys[firsts] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order], prepend=parts + 1))
                out = [(int(part[x[0]]), keys[firsts[x]].tobytes(), ids[firsts[x]].tobytes(), places[firsts[x]].tobytes(), None, None)
                       for x in np.split(order, cuts[1:])]
                if len(again):
                    turn += 1
                    out.append(((int(every_id[start]) + turn) % parts, keys[again].tobytes(), ids[again].tobytes(),
                                places[again].tobytes(), ids[theirs].tobytes(), places[theirs].tobytes()))
                kinds = [pa.int32(), *[pa.binary()] * 5]
                yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                                      names=["part", "keys", "ids", "places", "first_ids", "first_places"])

    def meet(group: pa.Table) -> pa.Table:
        def joined(rows: pa.Table, names: list[str]) -> list[np.ndarray]:
            kinds = dict(zip(("keys", "ids", "places", "first_ids", "first_places"), TYPES, strict=True))
            return [np.frombuffer(b"".join(x.as_buffer() for x in rows.column(n).combine_chunks()), dtype=kinds[n]) for n in names]

        done = pa.compute.is_valid(group.column("first_ids"))
        keys, ids, places = joined(group.filter(pa.compute.invert(done)), ["keys", "ids", "places"])
        _, again, theirs = split_repeats(keys, ids, places)
        old = joined(group.filter(done), ["keys", "ids", "places", "first_ids", "first_places"])
        new = (keys[again], ids[again], places[again], ids[theirs], places[theirs])
        columns = [np.concatenate(x) for x in zip(new, old, strict=True)]
        columns[0] = columns[0].view(np.int64)
        return pa.table(columns, names=["key", "id", "place", "first_id", "first_place"])

    return texts.select("id", "text").mapInArrow(pack, PACKED).groupBy("part").applyInArrow(meet, REPEATS)
