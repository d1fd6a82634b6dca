"""Byte-pair encoding by backtracking over longest matches, for vocabularies with word ends.

The usual encoder merges the best pair again and again.  This one walks a
piece of text once: an Aho-Corasick automaton gives the longest token that
starts at each place, and a token may follow another only if merging would
never join them across their border.  If nothing fits, the walk steps back
and tries a shorter token.  The result is exactly that of merging by rank.

White space always separates pieces, so words are encoded once and then
looked up.  Decoding copies token texts out of one buffer by an offset table.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .worker_caches import make_room, remembered

CACHED_WORDS = 200_000  # texts of words, and as many of pieces, that a Python worker remembers
PLAIN_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself, or one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes as the tokenizers library does with the same file."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.texts = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts.update({i: t for t, i in self.special.items()})
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {(self.vocab[a], self.vocab[b]): r for r, (a, b) in enumerate(pairs)}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for r, (a, b) in enumerate(pairs):
            self.halves.setdefault(self.vocab[a + b], (self.vocab[a], self.vocab[b], r))
        self.letters = byte_letters()
        # one private character marks the end of a word, so that every token is a plain string
        self.mark = ""
        self.matcher = ahocorasick.Automaton()
        self.marked: dict[str, int] = {}
        for text, i in self.vocab.items():
            marked = text.removesuffix(self.end) + self.mark if text.endswith(self.end) and text != self.end else text
            if i in self.halves or len(text.removesuffix(self.end)) == 1:
                self.marked[marked] = i
                self.matcher.add_word(marked[::-1], (len(marked), i))
        self.matcher.make_automaton()
        self.lengths = {i: len(m) for m, i in self.marked.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int | None] = {}
        self.words: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}
        self.library = Tokenizer.from_str(definition)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        size = max(self.texts) + 1
        raw = [(" " + self.texts.get(i, "")).encode() for i in range(size)]
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in raw])])
        self.buffer = np.frombuffer(b"".join(raw), np.uint8)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves the border between these two tokens.

        The merges that built both are undone from the latest on; if some
        earlier merge would have joined what then met at the border, it wins.
        """
        found = self.compatible.get((left, right))
        if found is None:
            a, b, limit, found = left, right, len(self.ranks), True
            while True:
                rank = self.ranks.get((a, b))
                if rank is not None and rank < limit:
                    found = False
                    break
                made_a, made_b = self.halves.get(a), self.halves.get(b)
                if made_a is None and made_b is None:
                    break
                if made_b is None or made_a is not None and made_a[2] > made_b[2]:
                    limit, a = made_a[2], made_a[1]
                    # a merge of equal rank further left goes first, so this border must be beaten strictly
                else:
                    limit, b = made_b[2] + 1, made_b[0]
            if len(self.compatible) >= CACHED_WORDS:
                self.compatible.clear()
            self.compatible[left, right] = found
        return found

    def next_shorter(self, token: int, text: str) -> int | None:
        """The longest token that is a proper prefix of ``token``, whose text is ``text``."""
        if token not in self.shorter:
            self.shorter[token] = next((self.marked[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.marked), None)
        return self.shorter[token]

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given in the vocabulary's byte letters without its end of word."""
        text = piece + self.mark
        n = len(text)
        longest = [None] * n
        for end, (size, token) in self.matcher.iter(text[::-1]):
            start = n - 1 - end  # in the reversed text a match ends where the token starts
            if longest[start] is None or size > longest[start][0]:
                longest[start] = (size, token)
        dead = set()
        out: list[int] = []
        at = 0
        token = longest[0][1] if longest[0] else None
        while True:
            while token is not None:
                stop = at + self.lengths[token]
                if stop not in dead and not (stop == n - 1) and (not out or self.may_follow(out[-1], token)):
                    break
                token = self.next_shorter(token, text[at:stop])
            if token is not None:
                out.append(token)
                at = stop
                if at == n:
                    return out
                token = longest[at][1] if longest[at] else None
            else:
                if not out:
                    raise ValueError(f"the vocabulary cannot spell {piece!r}")
                dead.add(at)
                token = out.pop()
                at -= self.lengths[token]
                token = self.next_shorter(token, text[at:at + self.lengths[token]])

    def pieces(self, word: str) -> Iterable[str]:
        """The pieces of a text without special tokens, in byte letters."""
        if word.isascii():
            return PLAIN_PIECES.findall(word.lower())
        if max(word) < "ɐ" and "İ" not in word and not any(0x7F < ord(c) < 0xA1 for c in word):
            return ["".join(map(self.letters.__getitem__, p.encode())) for p in PLAIN_PIECES.findall(word.lower())]
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))]

    def encode_word(self, word: str) -> bytes:
        """Ids of a text without plain blanks, as little-endian unsigned 32-bit integers."""
        parts = self.special_pattern.split(word) if self.special_pattern and "<" in word else [word]
        known, ids = self.known_pieces, []
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(self.special[part].to_bytes(4, "little"))
            elif part:
                for piece in self.pieces(part):
                    found = known.get(piece)
                    if found is None:
                        make_room(known, CACHED_WORDS)
                        found = known[piece] = array("I", self.encode_piece(piece)).tobytes()
                    ids.append(found)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        known = self.words
        make_room(known, CACHED_WORDS)
        for word in set(words).difference(known):
            known[word] = self.encode_word(word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts with blanks between them, in UTF-8."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        starts, sizes = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        before = np.cumsum(sizes) - sizes
        return self.buffer[np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)].tobytes()[1:]


def shared_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so its words stay known from task to task."""
    return remembered(f"pair encoder {zlib.crc32(definition.encode())}", lambda: WordEncoder(definition))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every row of ``docs`` (doc_id, text).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, and
    ``decoded`` what they decode to.  A null text counts as empty and gives no
    ids and an empty text.  ``tokenizer_file`` is read on Spark's driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(x.as_py() or "") for x in part.column("text")]
                yield pa.record_batch([part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                                       pa.array([encoder.decode(x) for x in ids], pa.binary()).cast(pa.string())],
                                      names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
