"""Token alignment against a plain version; all texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from crawlnote.llm.alignment import align, describe, rate_links, shared_ends
from crawlnote.llm.vocabularies import BYTE_LEVEL_FILE, PIECE_FILE, ByteLevelTokenizer, Spelling, byte_letters

DOCS = "doc_id long, text string, links string, a_ids int"  # two columns that operators use as names
TEXTS = [None, "", " ", "one", "Two words, two words.", "<|endoftext|> <s> </s> <unk>", "naïve 漢字かな 😀👩‍👩‍👧 \x00\x1f", "tab\tand\r\n\n\nlines   end  ",
         "zürich ▁ ﬁ  ", "Donaudampfschifffahrtsgesellschaft", "word " * 30_000, "x" * 50_000, "Two words, two words."]


def plain_tokens(text):
    """Tokens of both sides as (id, bytes), each tokenizer called as its library shows."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    letters = byte_letters()
    left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    return left, right


def plain_alignment(text):
    """Groups of ids, found by walking along both sides."""
    if not text:
        return []
    a, b = plain_tokens(text)
    if any(b"".join(token for _, token in side) != (" " + text).encode() for side in (a, b)):
        return []
    groups, i, j, x, y = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if x <= y and i < len(a):
            groups[-1][0].append(a[i][0])
            x, i = x + len(a[i][1]), i + 1
        else:
            groups[-1][1].append(b[j][0])
            y, j = y + len(b[j][1]), j + 1
        if x == y:
            groups.append(([], []))
    return groups[:-1]


def test_same_as_a_walk_along_both_sides(spark):
    frame = spark.createDataFrame([(i, text, "", 1) for i, text in enumerate(TEXTS)] + [(None, "one", "", 1)], DOCS)
    want = {i: plain_alignment(text) for i, text in enumerate(TEXTS)} | {None: plain_alignment("one")}
    counts = Counter((a[-1], b[-1]) for groups in want.values() for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: r for r in rate_links(describe(frame)).collect()}
    assert len(got) == len(want) and sum(map(bool, want.values())) >= 10
    for i, groups in want.items():
        r, links = got[i], [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (r.n_groups, r.n_links) == (len(groups), len(groups))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
        assert (r.count_sum, r.n_best) == (sum(counts[link] for link in links), sum(counts[link] == most[link[1]] for link in links))


def test_groups_list_all_tokens(spark):
    row = align(spark.createDataFrame([(1, "Two words, naïvely cut.", "", 1)], DOCS)).first()
    groups = plain_alignment("Two words, naïvely cut.")
    assert (row.a_sizes, row.b_sizes) == ([len(a) for a, _ in groups], [len(b) for _, b in groups])
    assert (row.a_ids, row.b_ids) == ([i for a, _ in groups for i in a], [i for _, b in groups for i in b])


def test_empty_table(spark):
    assert rate_links(describe(spark.createDataFrame([], DOCS))).count() == 0


def test_shared_ends_of_random_cuts():
    rng = np.random.default_rng(5)
    for density in (0.02, 0.3, 0.9):
        total, stops = 3000, np.array([1, 500, 501, 2999, 3000])
        a, b = (np.union1d(np.flatnonzero(rng.random(total) < density) + 1, stops) for _ in range(2))
        last = np.searchsorted(a, stops)
        assert a[shared_ends(a, b, np.concatenate([[0], last[:-1] + 1]), last)].tolist() == np.intersect1d(a, b).tolist()


def test_endless_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), encoding="utf-8") as file:
        coder = ByteLevelTokenizer(file.read())
    (ids,) = coder.encode([" " * 1_000_000 + "x"])
    assert b"".join(coder.bytes[i] for i in ids) == b" " * 1_000_001 + b"x"


def test_tokens_spell_their_texts():
    spelling = Spelling([b"a", b" b", b"", "é".encode()])
    ids = [np.array(x, "uint32") for x in ([], [0, 1], [2], [3, 3, 2], [])]
    assert spelling.texts(ids) == [b"", b"a b", b"", "éé".encode(), b""]
    assert spelling.texts(ids[:1]) == [b""]
