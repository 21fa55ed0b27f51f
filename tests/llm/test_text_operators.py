"""Corpus operators on small tables built here; all texts are made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from crawlnote.llm import chat, licences, mixing, quality_rules, simhash, token_counts, tokens
from crawlnote.llm.components import _point_to_smallest
from crawlnote.llm.packing import pack, plan_packing

DOCS = "doc_id long, text string, score int, node string"  # two columns that operators use as names
ODD = [(0, None, 1, "x"), (1, "", 2, "y"), (2, "one", 3, None), (3, "one", 3, None), (3, "one", 3, None), (4, "Ünï cödé " * 3000, None, "z")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_chats_read_back_exactly(spark):
    hard = [r"<|im_end|>", r"<\|x|>", "a<", "|b<|im_next|>", "", None, "line\nline", "<<|im_start|>user\n", "\\"]
    rows = [(c, t, role, hard[(c + t) % len(hard)]) for c in range(9) for t, role in enumerate(["system", "user", "user", "assistant", "assistant", None, "a\n<|b"])]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(frame).collect()}
    for c in range(9):
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        loss = "".join(text for role, text in turns if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))
    assert chat.chat_digests(frame.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [None, "a", "b", "c", "d"][i % 5 if i % 3 else 1], int(rng.integers(0, 60))) for i in range(900)] + [(900, "e", None), (900, "e", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size int")
    got = mixing.mix(frame).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    want, open_ = {}, sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(open_)}
    while True:
        level = (1.5 * sum(sizes.values()) - sum(want.values())) / sum(weight[s] for s in open_)
        full = [s for s in open_ if level * weight[s] > 2 * sizes[s]]
        want |= {s: 2 * sizes[s] for s in full}
        open_ = [s for s in open_ if s not in full]
        if not full:
            want |= {s: level * weight[s] for s in open_}
            break
    assert len(got) == len(rows) and target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(frame.repartition(5)).collect()), key=str)
    assert mixing.mix(frame.limit(0)).count() == 0


def test_fingerprints_and_groups(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    base = [f"w{x}" for x in rng.integers(0, 500, 400)]
    texts = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 400, 40)] + [" ".join(f"v{x}" for x in rng.integers(0, 99, 50)) for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for distance, segments in ((3, 2), (6, 3)):
        got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(frame, 3, distance, segments).collect()}
        prints, label = [plain(t) for t in texts], list(range(len(texts)))
        for _ in texts:
            label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= distance) for i in range(len(texts))]
        assert got == {i: (prints[i], label[i]) for i in range(len(texts))}
    odd = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_docs).collect())
    assert odd == Counter({(0, 0): 1, (1, 0): 1, (2, 2): 1, (3, 2): 2, (4, 4): 1})
    assert simhash.near_duplicates(no_docs).count() == 0


def test_fingerprint_lookups_are_not_broadcast(spark, odd_docs):
    """There are many lookups for each fingerprint, so the driver must not gather them, however small the table looks."""
    prints = spark.range(1000).selectExpr("xxhash64(id) AS fingerprint", "id AS node")
    plan = simhash.close_pairs(prints, 3, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [segment" in plan and "Broadcast" not in plan
    plan = simhash.near_duplicates(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [fingerprint" in plan


def test_linked_nodes_are_not_broadcast(spark, odd_docs):
    """Nodes grow with the documents, so no step of grouping them may gather them on the driver."""
    links = spark.range(1, 1000).selectExpr("id AS a", "id - 1 AS b")
    for rows, joins in ((_point_to_smallest(links), 2), (simhash.near_duplicates(odd_docs), 2)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") >= joins and "Broadcast" not in plan


def test_quality_rules(spark, odd_docs, no_docs):
    assert quality_rules.repeated_words(b"a b c d e f g h a b c d e f g h x".split()) == 16
    assert quality_rules.text_statistics("a#\n\na#\n b") == (3, 5, 2, 1, 0)
    good = " ".join(f"word{i}" for i in range(40))
    frame = spark.createDataFrame([(10, good), (11, good.replace(" ", "### ")), (12, good.upper()), (13, good[:30])], "doc_id long, text string")
    got = {r.doc_id: r.rejected_by for r in quality_rules.judge(frame).collect()}
    assert got == {10: None, 11: "symbols", 12: "shouting", 13: "short_or_repetitive"}
    assert [r.base_failed for r in quality_rules.judge(odd_docs).collect()] == [True] * 6
    assert quality_rules.judge(no_docs).count() == 0


def test_licence_notices(spark, odd_docs, no_docs):
    long = licences.NOTICES["MIT"][1]
    texts = ["Und mehr. Released under the MIT License. Ende", "released under no licence at all", long.replace("free of charge", "free of all charge"), "x " * 5 + long[:90]]
    got = {(r.doc_id, r.licence, r.notice) for r in licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {(0, "MIT", 0), (2, "MIT", 1)}
    assert licences.scan(odd_docs).count() == 0 and licences.scan(no_docs).count() == 0


def test_short_notices_and_more_licences(spark):
    texts = {
        "All-Rights-Reserved": "All rights reserved.", "LGPL-3.0": licences.NOTICES["LGPL-3.0"][1], "AGPL-3.0": licences.NOTICES["AGPL-3.0"][1],
        "MPL-2.0": licences.NOTICES["MPL-2.0"][1], "ISC": licences.NOTICES["ISC"][1], "CC0-1.0": "Licensed under CC0 1.0.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    rows = [(name, before + text + after) for name, text in texts.items() for before, after in (("", ""), ("Four words before it. ", " End"))]
    rows += [("none", "all rights"), ("none", "All rights are reserved"), ("none", "rights reserved all")]
    got = licences.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert Counter(r.doc_id for r in got if r.licence == r.doc_id) == Counter({name: 2 for name in texts})
    assert not [r for r in got if r.doc_id == "none"]
    assert sorted(r.first_word for r in got if r.licence == "All-Rights-Reserved") == [0, 4]


def test_sibling_licences_keep_their_names(spark):
    gpl2 = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version. ")
    lgpl3 = gpl2.replace("GNU General", "GNU Lesser General").replace("version 2", "version 3")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
           "following disclaimer in the documentation and/or other materials provided with the distribution. ")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission. ")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    texts = [
        (gpl2, {"GPL-2.0"}), (lgpl3 + gpl2, {"LGPL-3.0", "GPL-2.0"}), (bsd + end, {"BSD-style", "BSD-2-Clause"}),
        (bsd + third + end, {"BSD-style", "BSD-3-Clause"}), ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 1.", set()),
        ("This work is licensed under a Creative Commons Attribution 2.5 Generic License.", set()),
        (gpl2 + "So much for that. " * 9 + gpl2.replace("version 2", "version 3"), {"GPL-2.0", "GPL-3.0"}),
    ]
    got = licences.scan(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")).collect()
    assert [{r.licence for r in got if r.doc_id == i} for i in range(len(texts))] == [want for _, want in texts]
    assert [r.first_word for r in got if (r.doc_id, r.licence) == (7, "GPL-3.0")] == [len(re.findall(r"\w+", gpl2)) + 36]


def test_notices_of_five_words_are_found_everywhere(spark):
    notices = {f"licence {i}": [f"Free under terms number {i}"] for i in range(20)}
    rows = [(f"licence {i}", f"a{k} b{k} c{k} d{k} Free under terms number {i} e{k} f{k} g{k} h{k}") for i in range(20) for k in range(30)]
    got = licences.scan(spark.createDataFrame(rows, "doc_id string, text string"), notices).collect()
    assert len(got) == len(rows) and all((r.doc_id, r.first_word) == (r.licence, 4) for r in got)


def test_notices_in_a_very_long_text(spark):
    grant, gap = licences.NOTICES["MIT"][1], "word " * 997
    long = "Released under the MIT License. " * 20_000
    frame = spark.createDataFrame([(0, long), (1, gap + grant + " " + gap + "All rights reserved."), (2, gap * 3 + "Licensed under CC0 1.0.")], "doc_id long, text string")
    got = {(r.doc_id, r.licence): (r.first_word, r.containment) for r in licences.scan(frame).collect()}
    words = len([word for word in re.split(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+", grant.lower()) if word])
    assert got == {(0, "MIT"): (0, 1.0), (1, "MIT"): (997, 1.0), (1, "All-Rights-Reserved"): (2 * 997 + words, 1.0), (2, "CC0-1.0"): (3 * 997, 1.0)}


def test_token_ids_with_any_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    odd = [chr(c) for c in range(0x3001) if c < 33 or 0x7F <= c <= 0xA0 or chr(c).isspace()]
    texts = [text for c in odd for text in (f"a{c}b", f"{c}a {c}{c} b's{c}", c)] + ["".join(f"x{c}" for c in odd)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.WordEncoder(definition).encode(texts)]
    assert got == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_source_mix_of_texts_without_words(spark):
    rows = [(i, text, "a") for i, text in enumerate([None, "", " \n ", "one two", "three", "four five six"])]
    got = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert {r.doc_id for r in got} == {3, 4, 5}


def test_stages_with_null_and_repeated_ids(spark):
    words = [" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd"]
    rows = [(None, words[0], "s"), (None, words[1], "s"), (7, words[2], "s"), (7, words[3], "s"), (5, words[3], "s"), (None, words[3], "s"), (7, words[2], "s")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = Counter((r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, frame, "").collect())
    assert kept == Counter([(None, words[0]), (None, words[1]), (7, words[2]), (5, words[3])])
    mixed = corpus_pipeline.mix_sources(spark, frame, "").collect()
    assert len(mixed) in (10, 11) and {tuple(r) for r in mixed} == set(rows)  # half as many again, the last one whole


def test_length_table(spark):
    lengths = [1, 1, 4, 9, None]
    rows = token_counts.length_table(spark.createDataFrame([("s", n) for n in lengths], "source string, tokens long"), "source").collect()
    full = [n or 0 for n in lengths]
    assert {r.context_limit: (r.documents, r.longer, r.truncated_tokens, r.quantile) for r in rows} == {
        n: (full.count(n), sum(m > n for m in full), sum(min(m, n) for m in full), pytest.approx(sum(m <= n for m in full) / 5)) for n in full}


def test_packing(spark, odd_docs, no_docs):
    rows = pack(odd_docs, capacity=100).collect()
    assert Counter(r.doc_id for r in rows if r.piece == 0) == Counter({0: 1, 1: 1, 2: 1, 3: 2, 4: 1})
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[r.sequence_id] == r.offset and len(r.ids) == 4 * r.length
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 100 and len(filled) == -(-sum(filled.values()) // 100)
    assert pack(no_docs).count() == 0
    assert len(plan_packing(np.zeros(101, "int64"))) == 0
