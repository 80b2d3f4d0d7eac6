"""Packing with neighbours: exact round trips, and likeness within sequences. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from snapdelta.llm import retrieval_packing as packing
from snapdelta.llm.tokens import BYTE_TOKENIZER, load_byte_tokenizer, load_tokenizer, tokenizer_path

ODD_TEXTS = [None, "", "  two  spaces\n\n\nlines \t", "it's <|endoftext|> here", "T̈ é é 日本語 🙂", "x" * 5000, "word " * 9000, "same", "same"]


def packed(spark, rows, **options):
    documents = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    return packing.pack_with_neighbours(documents, tokenizer_path(BYTE_TOKENIZER), **options).collect()


def library_ids(text: str | None) -> list[int]:
    whole = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    return [*whole.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("shard_tokens", [3000, 1_000_000])
def test_every_id_is_in_one_piece_and_nothing_is_padded(spark, shard_tokens):
    texts = ODD_TEXTS + [f"{random.Random(n).choice('abc')} story " * (n * 7 % 900) for n in range(60)]
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in packed(spark, [(n, t, "x") for n, t in enumerate(texts)], shard_tokens=shard_tokens):
        assert len(row["ids"]) == 4 * row["length"] > 0
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        documents[row["doc_id"]].append(row)
    for n, text in enumerate(texts):
        pieces = sorted(documents[n], key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces[:-1])]).tolist()
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == library_ids(text) and {r["doc_tokens"] for r in pieces} == {len(ids)}
    for places in sequences.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= packing.SEQUENCE_TOKENS and filled & (filled - 1) == 0


def test_sequences_hold_documents_of_one_subject(spark):
    subjects = [[f"{a}{b}" for b in ("tide", "mast", "wick", "loom", "fern", "gale")] for a in ("sea", "red", "old", "low", "new")]
    chosen = random.Random(3)
    rows = [(n, " ".join(chosen.choices(subjects[n % 5], k=150)), None) for n in range(300)]
    sequences = defaultdict(Counter)
    for row in packed(spark, rows):
        sequences[row["sequence_id"]][row["doc_id"] % 5] += row["length"]
    main = sum(max(c.values()) for c in sequences.values())
    assert main > 0.9 * sum(sum(c.values()) for c in sequences.values())


def test_scores_are_those_of_bm25():
    texts = [np.array(t, "<u2") for t in ([5, 5, 7, 1], [7, 8, 9, 9, 9, 1], [5, 1], [4, 4, 1])]
    frequencies = np.zeros(packing.VOCABULARY)
    frequencies[[4, 5, 7, 8, 9]] = [1.5, 0.6, 0.7, 1.2, 1.1]
    average = sum(map(len, texts)) / 4

    def score(text, query):
        found = Counter(text.tolist())
        norm = 1.2 * (0.25 + 0.75 * len(text) / average)
        return sum(frequencies[t] * found[t] * 2.2 / (found[t] + norm) for t in set(query.tolist()) if found[t])

    index = packing.ShardIndex(texts, frequencies)
    for query in texts:
        assert np.allclose(index.scores(query), [score(text, query) for text in texts])


def test_frequencies_count_all_documents(spark):
    documents = spark.createDataFrame([(n, "common" + " rare" * (n == 0)) for n in range(10)], "doc_id long, text string")
    path = tokenizer_path(BYTE_TOKENIZER)
    found = packing.inverse_frequencies(packing.encode_documents(documents, path))
    (rare,) = load_byte_tokenizer(path).encode(" rare")
    assert math.isclose(found[rare], math.log(9.5 / 1.5)) and found[packing.DOCUMENT_END] == 0


def test_an_empty_table_gives_an_empty_one(spark):
    assert packed(spark, []) == []


def test_the_fast_tokenizer_gives_the_librarys_ids(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    encoding = load_byte_tokenizer(tokenizer_path(BYTE_TOKENIZER))
    for (text,) in spark.read.parquet(folder).select("text").collect():
        assert [*encoding.encode(text or "", allowed_special="all"), 1] == library_ids(text)
