"""Encoding with a worker's cache equals the tokenizers library, also while the cache forgets."""

import os
import random
from array import array

from tokenizers import Tokenizer

from gaugeline.llm import token_files
from gaugeline.llm.worker_caches import make_room, remembered


def test_cached_ids_equal_the_library_while_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    encoder = token_files.CachedEncoder(definition)
    rng = random.Random(3)
    odd = ["It's", "O'Neil's", "<|endoftext|>", "ab<|endoftext|>cd", "ÀÉ×", "İx", "a1b2...", "'s", "&&'re", "ª", "ÿŸ", "", "\t", "éa", "Straße,", "日本", "---"]
    for _ in range(40):
        words = ["".join(rng.choices("abcÉöXY", k=rng.randint(1, 9))) + rng.choice(["", ",", ".'", "&&&"]) for _ in range(60)]
        texts = [" ".join(rng.choices(words + odd, k=30)) for _ in range(3)]
        assert [array("i", x).tolist() for x in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_worker_holds_one_object_and_forgets_old_entries_first():
    first = remembered("one", dict)
    assert remembered("one", dict) is first
    remembered("two", dict)
    assert remembered("one", dict) is not first
    known = {i: i for i in range(10)}
    make_room(known, 10)
    assert len(known) == 10
    make_room(known, 9)
    assert list(known) == [5, 6, 7, 8, 9]
