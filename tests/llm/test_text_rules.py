"""Chat formatting, licences, quality rules and language-model scores on a few made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np

from snapdelta.llm.chat import conversation_digests, format_conversations
from snapdelta.llm.language_model import is_held_out, score_documents
from snapdelta.llm.licenses import TEMPLATES, scan_licenses
from snapdelta.llm.quality_rules import FEATURES, apply_rules, learn_rules, text_statistics
from snapdelta.llm.word_contexts import TextMixer, WordTree, count_bits


def test_conversations_read_back_exactly(spark):
    # Made up for the test: texts full of the template's own control strings.
    tricky = [r"\### Assistant: </turn> ok", "### ### : : \\", "</turn>\n</turn>\n###  \\\\", None, ""]
    rows = [(1, n, ("user", "assistant", "a: b", None)[n % 4], text) for n, text in enumerate(tricky * 2)] + [(2, None, "user", "hi"), (2, 1, "assistant", "yes")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row["conv_id"]: row for row in conversation_digests(conversations).collect()}
    for conv in (1, 2):
        turns = [(role or "", text or "") for own, _, role, text in rows if own == conv]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert found[conv]["n_turns"] == len(turns)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert {row["conv_id"]: row["valid"] for row in format_conversations(conversations).collect()} == {1: False, 2: True}


def test_licenses_come_from_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a/b/COPYING", "Some words. Licensed under the Apache License, Version 2.0."),
        ("a/x.txt", "nothing here"),
        ("a/b/c/y.txt", None),
        ("a/b/z.txt", "text\nThis work is licensed under the GNU General Public License, version 3."),
        ("a/b/driver.txt", "He showed his driving licence to everyone in the street that day."),
        (None, ""),
    ]
    found = scan_licenses(spark.createDataFrame([(*x, 1) for x in files], "path string, text string, license int")).collect()
    assert {row["path"]: row["license"] for row in found} == {"LICENSE": "MIT", "a/b/COPYING": "Apache-2.0", "a/x.txt": "MIT", "a/b/c/y.txt": "Apache-2.0", "a/b/z.txt": "GPL-3.0", "a/b/driver.txt": "Apache-2.0", None: None}


def test_usual_forms_of_licenses_are_recognised(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"
    apache = "# Copyright 2020 Someone\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.\n#\nimport os\n"
    forms = {
        "Licensed under the MIT License.": "MIT",
        "MIT License": "MIT",
        f"The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n{grant}": "MIT",
        "BSD 3-Clause License": "BSD-3-Clause",
        "BSD 2-Clause License": "BSD-2-Clause",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "GPL-2.0",
        "GNU GENERAL PUBLIC LICENSE": "GPL-1.0-or-later",
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        apache: "Apache-2.0",
        "All rights reserved. See the license agreement of your vendor.": None,
        "SPDX-License-Identifier: Zlib": None,
    }
    texts = {license: own[-1].replace("<year>", "2021").replace("<copyright holders>", "Someone") for license, own in TEMPLATES.items() if len(own[-1]) > 500}
    files = [(f"{n}/x.txt", text, license) for n, (text, license) in enumerate(forms.items())]
    files += [(f"{license}/LICENSE", f"Our product\n\n{text}", license) for license, text in texts.items()]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string, expected string")).collect()
    assert len(texts) == 11
    assert {row["path"]: row["license"] for row in found} == {path: license for path, _, license in files}


def test_text_statistics_of_odd_texts(spark):
    texts = [None, "", " \n ", "a b c a b c a b", "x\nx\n\nx y|", "a a a a a"]
    rows = text_statistics(spark.createDataFrame([(n, x, "old") for n, x in enumerate(texts)], "doc_id long, text string, n_words string")).orderBy("doc_id").collect()
    assert [(r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows] == [(0, 0, 0, 0, 0)] * 3 + [(8, 8, 0, 0, 8), (4, 5, 1, 1, 0), (5, 5, 0, 0, 5)]


def test_rules_tell_held_out_documents_apart(spark):
    rng = np.random.default_rng(2)
    rows, bad = rng.random((600, len(FEATURES))), np.arange(600) % 4 == 0
    rows[bad, 2] += 2
    rules = learn_rules(rows, bad)
    assert rules and all(condition.feature == list(FEATURES)[2] for condition in rules[0])
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = apply_rules(spark.createDataFrame([(1, "word " * 60), (2, " ".join(map(str, range(60))))], "doc_id long, text string"), none)
    assert {row["doc_id"]: row["kept"] for row in kept.collect()} == {1: False, 2: True}


def test_scores_count_words_exactly_and_are_probabilities(spark):
    texts = [None, "", *["the cat and the dog " * 5, "le chat et le chien", "unheard wörds"] * 8]
    rows = score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    words = {n: [*(text or "").encode().lower().split(), b"\n"] for n, text in enumerate(texts)}
    counts = Counter(word for n, own in words.items() if not is_held_out(n) for word in own)
    total, different = sum(counts.values()), len(counts)
    for row in rows:
        own = words[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[x] + 1) / (total + different + 1)) for x in own))
        assert -1000 < row["score"] < 0
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_scores_depend_on_the_words_before(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(40)]
    follower = dict(zip(words, rng.sample(words, 40)))
    texts = []
    for _ in range(300):
        text = [rng.choice(words)]
        while len(text) < 60:
            text.append(follower[text[-1]] if rng.random() < 0.9 else rng.choice(words))
        texts += [text, rng.sample(text, 60)]
    documents = [(n, " ".join(text)) for n, text in enumerate(texts)]
    scores = {row["doc_id"]: row for row in score_documents(spark.createDataFrame(documents, "doc_id long, text string")).collect()}
    pairs = [(scores[n], scores[n + 1]) for n in range(0, len(texts), 2)]
    assert all(math.isclose(one["base_score"], other["base_score"]) for one, other in pairs)
    assert all(one["score"] > other["score"] + 5 for one, other in pairs)
    assert all(row["score"] > row["base_score"] for row in scores.values() if row["held_out"] and row["doc_id"] % 2 == 0)


def test_probabilities_of_the_next_word_add_up_to_one():
    rng = np.random.default_rng(2)
    tree = WordTree(np.array([0.4, 0.2, 0.15, 0.1, 0.1, 0.05]))
    words, tables = rng.integers(0, 6, 5000).astype(np.int32), np.zeros((2, 2 << 14), np.float32)
    count_bits(tables, tree, words, np.array([0, 2500]))
    mixer = TextMixer(tree, tables)
    mixer.learn(words, np.array([0, 2500]))
    texts = np.array([[1, 3, n] for n in range(6)], np.int32).ravel()
    assert math.isclose(sum(10 ** mixer.log10_probabilities(texts, np.arange(0, 18, 3))[2::3]), 1, rel_tol=1e-6)
