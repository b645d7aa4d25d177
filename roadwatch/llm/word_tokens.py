"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

import os
import re
import sys
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
KNOWN_WORDS = 300_000  # about 65 MB in a worker
KNOWN_BYTES = 64
WORDS_AT_ONCE = 5000
TEXTS_AT_ONCE = 4000  # they share many words, so more texts cost less each
MARKS = "!#$%&*,.:;?"
END_MARKS = re.compile(rf"(?<=[A-Za-z])[{MARKS}]+\Z")
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """File ``name`` of the tokenizer folder, by default that in TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def word_encoder(definition: str, known_words: int = KNOWN_WORDS) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, as little-endian unsigned 32-bit bytes.

    ``definition`` is the JSON of a tokenizer that drops white space, so the ids
    of a text are those of its words in turn.  A process remembers the first
    ``known_words`` different words, but for those over ``KNOWN_BYTES`` bytes; the others
    are encoded for each call.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Fewer different words are left where case and marks at the end change nothing else.
    ignores_case = tokenizer.encode("Word").ids == tokenizer.encode("word").ids
    parts_marks = all(tokenizer.encode(f"word{marks}").ids == tokenizer.encode(f"word {marks}").ids
                      for marks in (*MARKS, MARKS))
    # A word of plain letters needs only the model where the steps before it leave such words alone.
    steps = tokenizer.normalizer, tokenizer.pre_tokenizer
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    plain = (Tokenizer(tokenizer.model) if all(steps) and steps[0].normalize_str(LETTERS) == LETTERS
             and [part for part, _ in steps[1].pre_tokenize_str(LETTERS)] == [LETTERS]
             and not any(map(str.isalpha, added)) else tokenizer)
    # Spark reuses a Python worker for many tasks, so what one has learned serves
    # the next.  This module travels by value; a module of its own keeps the words.
    kept = sys.modules.setdefault("_known_words", ModuleType("_known_words"))
    known: dict[str, bytes] = vars(kept).setdefault(str(hash(definition)), {})

    def learn(words: list[str], by: Tokenizer) -> None:
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            encoded = by.encode_batch_fast(some, add_special_tokens=False)
            known.update((w, np.array(e.ids, ID_TYPE).tobytes()) for w, e in zip(some, encoded))

    def ids_of_words(words: list[str]) -> list[bytes]:
        """The ids of different words."""
        cuts = [END_MARKS.search(word) if parts_marks else None for word in words]
        stems = [word[:cut.start()] if cut else word for word, cut in zip(words, cuts)]
        new = set(stems).union(cut[0] for cut in cuts if cut).difference(known)
        letters = {word for word in new if word.isascii() and word.isalpha() and word.islower()}
        learn(list(letters), plain)
        learn(list(new - letters), tokenizer)
        ids = [known[stem] + known[cut[0]] if cut else known[stem] for stem, cut in zip(stems, cuts)]
        full = len(known) > known_words
        for word in new:
            if full or len(word) > KNOWN_BYTES:
                del known[word]
        return ids

    def ids_of_texts(texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        split = pc.ascii_split_whitespace(pc.ascii_lower(column) if ignores_case else column)
        words = split.values.dictionary_encode()
        ids = pa.array(ids_of_words(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()]
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]

    def encode(texts: list[str]) -> list[bytes]:
        ids = ids_of_texts(texts)
        pa.default_memory_pool().release_unused()  # a reused worker would hold it through later tasks
        return ids

    return encode
