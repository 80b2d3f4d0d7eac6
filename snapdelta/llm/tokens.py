"""Token ids of whole texts from the ``tokenizers`` library, encoding each distinct word once per worker.

White space always separates words for a tokenizer that drops it, so the ids of
a text are the ids of its words one after the other. A worker process keeps the
ids of the words it has met, up to ``CACHED_WORDS``, and starts anew beyond that.
"""

from __future__ import annotations

import gc
import os
from base64 import b64decode
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 600_000
#: Words that go through the library in one call.
ENCODED_WORDS = 5_000
BATCH_ROWS = 1_000
#: Sentence marks after a letter or digit are tokens of their own, so words are encoded without them.
MARKS = b".,;:!?*#$%&"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL counts as the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def sliced(batches, rows: int = BATCH_ROWS):
    """The record batches cut into smaller ones, so that few texts are in memory as Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


@contextmanager
def collection_paused():
    """Pause garbage collection while many objects are made that last: it would visit them all again and again."""
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in ``path``, without the truncation and padding that its file may ask for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Turns UTF-8 texts into little-endian unsigned 32-bit token ids."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.words: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            self._learn(words)
            return b"".join(map(self.words.__getitem__, words))

    @collection_paused()
    def prepare(self, texts: list[bytes]) -> None:
        """Learn the new words of many texts in one call of the library."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new: set[bytes] = set()
        for text in texts:
            new.update(text.split())
        self._learn(new)

    def _learn(self, words) -> None:
        known = self.words
        known[b""] = b""
        cut, parts = [], set()
        for word in set(words) - known.keys():
            if b"|" in word and (b"<|" in word or b"|>" in word):  # may be a control token, which is told by its exact spelling
                parts.add(word)
                continue
            lower = word.lower() if word.isascii() else word  # other words are composed before they are lower-cased
            stem = lower.rstrip(MARKS)
            if not stem[-1:].isalnum():
                stem = lower
            parts.add(stem)
            if stem != word:
                marks = lower[len(stem) :]
                parts.add(marks)
                cut.append((word, stem, marks))
        new = list(parts - known.keys())
        for at in range(0, len(new), ENCODED_WORDS):
            own = new[at : at + ENCODED_WORDS]
            known.update(zip(own, self._encode_words(own), strict=True))
        for word, stem, marks in cut:
            known[word] = known[stem] + known[marks]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, from one encoding of all of them joined by spaces."""
        joined = b" ".join(words).decode()
        encoding = self.tokenizer.encode(joined, add_special_tokens=False)
        ids = np.asarray(encoding.ids, dtype="<u4")
        starts = np.cumsum([0, *(len(word) + 1 for word in joined.split(" "))])
        token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(ids))[::2]
        bounds = 4 * np.searchsorted(token_starts, starts)
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker process's encoder for the tokenizer in ``path``."""
    return TextEncoder(path)


BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary cuts a text before it merges bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def load_byte_tokenizer(path: str):
    """The byte-level tokenizer whose ranks are in ``path``.

    It gives the same ids as the ``tokenizers`` file of the same vocabulary, six times as fast.
    """
    import tiktoken

    with open(path, "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens=BYTE_SPECIAL)
