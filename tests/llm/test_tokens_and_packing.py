"""Tokenizing, token files and packing, against the tokenizer library and exact round trips."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np

from snapdelta.llm.bpe import encode_documents
from snapdelta.llm.packing import pack, pack_documents, plan_packing
from snapdelta.llm.token_files import read_token_files, with_checksum, with_start, write_token_files
from snapdelta.llm.tokens import load_tokenizer, tokenizer_path
from snapdelta.sources.workspace import scratch

# Made up for the test: control strings, odd letters and punctuation, NULL and empty texts, a repeated row.
TEXTS = [None, "", " \n\t", "a<|endoftext|>b <|ENDOFTEXT|> C", "It's I'LL 12ab3 don't!!! x .,a", "éa 日本語 😀 İS Σας ß", "x\x00y \x1c z\x85w", "the of and " * 3000, "the of and " * 3000]


def _documents(spark):
    rows = [(n, text, n) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)


def _ids(text: str | None, *end: int) -> bytes:
    ids = load_tokenizer(tokenizer_path()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *end], dtype="<u4").tobytes()


def test_trie_encoding_equals_the_library(spark):
    tokenizer = load_tokenizer(tokenizer_path())
    for row in encode_documents(_documents(spark), tokenizer_path()).collect():
        ids = _ids(TEXTS[row["doc_id"]])
        decoded = tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
        assert row["n_tokens"] == len(ids) // 4
        assert row["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_token_files_read_back(spark):
    path = scratch(spark, "token-files-test")
    write_token_files(_documents(spark), path, tokenizer_path())
    rows = with_start(with_checksum(read_token_files(spark, path)), path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = _ids(text, 2)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_packed_pieces_fill_sequences_without_gaps(spark):
    pieces = pack_documents(_documents(spark), tokenizer_path(), 1000).collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for piece in pieces:
        own = _ids(TEXTS[piece["doc_id"]], 1)[4 * piece["start"] : 4 * (piece["start"] + 1000)]
        assert (piece["length"], piece["ids_crc32"]) == (len(own) // 4, zlib.crc32(own))
        places.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    assert sum(piece["length"] for piece in pieces) == sum(len(_ids(text, 1)) // 4 for text in TEXTS)
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1000


def test_large_items_are_matched_in_pairs():
    plan = plan_packing({60: 3, 40: 3, 35: 2, 10: 3}, 100)
    assert max(first + 1 for _, _, first, _, _ in plan) <= 4
    assert plan_packing({}, 100) == []


def test_packing_an_empty_table(spark):
    assert pack(spark.createDataFrame([], "length long, offset string"), 10).count() == 0
