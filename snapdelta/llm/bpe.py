"""Byte-pair encoding of distinct words along a trie of their shared prefixes, and decoding.

The pairs of neighbouring tokens decide whether a sequence of tokens is the
encoding of its text. So the encoding of a prefix is known from its last token:
the one token that ends there and goes with the last token of the shorter prefix
before it. Walking a trie depth-first, each prefix that words share is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import struct
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm.tokens import CACHED_WORDS, collection_paused, load_tokenizer, sliced, text_bytes, tokenizer_path
from snapdelta.sources.tables import read_table

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PrefixTrieEncoder:
    """Encodes texts as the ``tokenizers`` library does with a word-level BPE file whose tokens mark word ends.

    The library normalizes and the file's pattern cuts words into pieces; the trie
    holds the pieces, with the mark on the last byte's symbol.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"]
        pairs = (x if isinstance(x, list) else x.split(" ") for x in model["merges"])
        self.merge_rank = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.control = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.control_pattern = regex.compile("(" + "|".join(map(regex.escape, self.control)) + ")")
        self.pieces_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.normalize = load_tokenizer(path).normalizer.normalize_str
        self.strings = {number: token for token, number in [*self.vocabulary.items(), *self.control.items()]}
        self.longest = max(map(len, self.vocabulary))
        # Each byte has a printable character in the vocabulary: its own, or the next free one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        self.byte_symbols = {byte: 256 + n for n, byte in enumerate(hidden)}
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[bytes, tuple[bytes, bytes]] = {}
        self.pieces: dict[str | int, tuple[bytes, bytes]] = {}

    def _merged(self, symbols: list[str]) -> list[str]:
        """Plain BPE: merge the pair of lowest rank until none is left."""
        while len(symbols) > 1:
            rank, at = min((self.merge_rank.get(pair, len(self.merge_rank)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.merge_rank):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def _goes_with(self, first: str, second: str) -> bool:
        """Whether both tokens stay apart, as they are, when their joined text is encoded."""
        pair = (first, second)
        if (known := self.follows.get(pair)) is None:
            ends = second.endswith(self.word_end) and second != self.word_end
            symbols = list(first + (second.removesuffix(self.word_end) if ends else second))
            if ends:
                symbols[-1] += self.word_end
            known = self.follows[pair] = self._merged(symbols) == [first, second]
        return known

    def _last_token(self, symbols: str, lasts: list[str], end: int, mark: str) -> str:
        """The last token of the encoding of ``symbols[:end]``, given those of its shorter prefixes."""
        longer = len(lasts[end - 1]) + 1  # most often a letter goes on with the last token
        for length in (longer, *range(1, min(end, self.longest) + 1)):
            start = end - length
            token = symbols[start:end] + mark
            if token in self.vocabulary and (self._goes_with(lasts[start], token) if start else self._merged_whole(token, mark)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def _merged_whole(self, token: str, mark: str) -> bool:
        key = ("", token)
        if (known := self.follows.get(key)) is None:
            symbols = list(token.removesuffix(mark) if mark else token)
            symbols[-1] += mark
            known = self.follows[key] = self._merged(symbols) == [token]
        return known

    def encode_pieces(self, pieces: set[str]) -> dict[str, list[int]]:
        """Token ids of distinct pieces; in sorted order they are a depth-first walk of their trie."""
        encoded, path, before = {}, [""], ""
        for piece in sorted(pieces):
            shared = 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                shared += 1
            del path[min(shared, len(path) - 1) + 1 :]
            for end in range(len(path), len(piece)):
                path.append(self._last_token(piece, path, end, ""))
            token, at, tokens = self._last_token(piece, path, len(piece), self.word_end), len(piece), []
            length = len(token) - len(self.word_end)
            while True:
                tokens.append(self.vocabulary[token])
                at -= length
                if not at:
                    break
                token = path[at]
                length = len(token)
            encoded[piece], before = tokens[::-1], piece
        return encoded

    def _pieces(self, normal: str) -> list[str]:
        """A normalized word's pieces, with a printable symbol for each byte."""
        found = [normal] if normal.isalpha() else self.pieces_pattern.findall(normal)
        return [x if x.isascii() and x.isprintable() else x.encode().decode("latin-1").translate(self.byte_symbols) for x in found]

    def _cut(self, word: str) -> list[str | int]:
        """A word with control tokens in it: their ids, and the pieces between them."""
        parts = [x for x in self.control_pattern.split(word) if x]
        return [y for x in parts for y in ([self.control[x]] if x in self.control else self._pieces(self.normalize(x)))]

    @collection_paused()
    def prepare(self, texts: list[bytes]) -> None:
        """Encode the words of many texts that are new to this encoder."""
        if len(self.words) > CACHED_WORDS // 2:
            self.words.clear()
            self.pieces.clear()
        words: set[bytes] = set()
        for text in texts:
            words.update(text.split())
        cut: dict[bytes, list[str | int]] = {}
        for word in words - self.words.keys():
            if b"<|" in word:
                cut[word] = self._cut(word.decode())
            elif word.isascii():
                cut[word] = self._pieces(word.lower().decode())
            else:
                cut[word] = self._pieces(self.normalize(word.decode()))
        new = {piece for pieces in cut.values() for piece in pieces} - self.pieces.keys()
        encoded = self.encode_pieces({piece for piece in new if isinstance(piece, str)})
        encoded.update({token: [token] for token in new if isinstance(token, int)})
        for piece, ids in encoded.items():
            self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids), self.decode(ids).encode()
        for word, pieces in cut.items():
            if len(pieces) == 1:
                self.words[word] = self.pieces[pieces[0]]
            else:
                found = [self.pieces[piece] for piece in pieces]
                self.words[word] = b"".join([ids for ids, _ in found]), b" ".join([text for _, text in found])

    def encode(self, text: bytes) -> bytes:
        """The ids of a prepared text as little-endian unsigned 32-bit integers."""
        return b"".join([self.words[word][0] for word in text.split()])

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings with spaces between them, as the library decodes with a file that names no decoder."""
        return " ".join([self.strings[x] for x in ids])


@lru_cache(maxsize=2)
def trie_encoder(path: str) -> PrefixTrieEncoder:
    """The worker process's encoder for the tokenizer in ``path``."""
    return PrefixTrieEncoder(path)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every whole text: its number of tokens, and digests of the ids and of the decoded text.

    A NULL or empty text has no tokens. Columns other than ``doc_id`` and ``text`` are
    ignored, and repeated rows give repeated rows.
    """

    def encode(batches):
        encoder = trie_encoder(tokenizer)
        for batch in sliced(batches):
            texts = text_bytes(batch.column(1))
            encoder.prepare(texts)
            counts, ids_digests, text_digests = [], [], []
            for text in texts:
                found = [encoder.words[word] for word in text.split()]
                ids = b"".join([x for x, _ in found])
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(b" ".join([x for _, x in found if x])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded and decoded again."""
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
