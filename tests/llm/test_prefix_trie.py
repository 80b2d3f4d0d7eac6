"""The conversation tree against a plain dictionary of all openings. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from snapdelta.llm import prefix_trie

TURNS = "turns array<struct<role: string, text: string>>"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations: list[tuple[int, list]]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, depth == len(turns)))
    for node in sorted(members, key=len, reverse=True):
        own = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) * (len(members[node]) - 1) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node, found in members.items():
        parent = min(members[node[:-1]])[0] if node else None
        ends = ",".join(str(c) for c, ends in sorted(found) if ends)
        numbers = (len(found), len(children[node]), leaves[node], saved[node])
        rows.append((min(found)[0], len(node), parent, *numbers, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def trie(spark, conversations, range_turns, monkeypatch):
    monkeypatch.setattr(prefix_trie.conversation_trie, "__defaults__", (range_turns,))
    table = spark.createDataFrame(conversations, f"conv_id long, {TURNS}")
    return sorted(map(tuple, prefix_trie.trie_digests(table).select(*COLUMNS).collect()), key=repr)


HELLO, WELL = ("user", "hello  there"), ("assistant", "very well\tthanks")
MADE_UP = [
    (9, [HELLO, WELL]),
    (4, [HELLO, WELL, ("user", "bye")]),
    (5, [HELLO, WELL, ("user", "bye")]),
    (6, [HELLO, ("assistant", "")]),
    (7, [("userhello  ", "there")]),  # other turn, same letters
    (3, []),
    (2, [("user", "long")] + [("user", "again")] * 40),
    (1, [("user", "long")] + [("user", "again")] * 39),
    *[(n, [HELLO, WELL]) for n in range(100, 160)],
]


@pytest.mark.parametrize("range_turns", [1_000_000, 10])
def test_nodes_match_a_dictionary_of_openings(spark, monkeypatch, range_turns):
    assert trie(spark, MADE_UP, range_turns, monkeypatch) == expected(MADE_UP)


def test_sequences_longer_than_the_matrix_are_ordered_by_their_rest(monkeypatch):
    monkeypatch.setattr(prefix_trie, "MATRIX_CELLS", len(MADE_UP))
    paths = [b"".join(hashlib.md5(repr(t).encode()).digest() for t in turns) for _, turns in MADE_UP]
    lengths = np.array([len(path) // 16 for path in paths])
    ids = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2).astype(np.uint64)
    order = prefix_trie._sorted_rows(paths, ids, np.cumsum(lengths) - lengths, lengths)
    assert [paths[i] for i in order] == sorted(paths)


@pytest.mark.parametrize("conversations", [[], [(8, []), (-7, [])], [(5, [HELLO]), (5, [HELLO])]])
def test_empty_tables_turnless_and_repeated_conversations(spark, monkeypatch, conversations):
    assert trie(spark, conversations, 1_000_000, monkeypatch) == expected(conversations)


def test_turns_are_gathered_in_order_with_nulls_as_empty_texts(spark):
    rows = [(1, 2, "user", "c", 0), (1, None, None, "a", 0), (1, 1, "user", None, 0), (1, 1, "user", None, 0)]
    gathered = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int"))
    assert [tuple(t) for t in gathered.first()["turns"]] == [("", "a"), ("user", ""), ("user", ""), ("user", "c")]
