"""Token alignment, sequence packing and the conversation tree against brute force. All texts and turns are made up for the test."""

import collections
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest

from stopweave.llm import conversation_tree, sequence_packing, token_alignment, vocabularies

TEXTS = [
    None, "", " ", "hi", "hello  world, it's I'LL\n\n x", "hello hello hello", "Étion dans, çouelle l'éonierç 日本 é", "a ▁ sign", "a<|endoftext|>b </s> <0x0A>",
    "same text", "same text", "tab\tand\x00nul ½ ﬁ", "word " * 3000, "x" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, length int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    return lambda text, plain=False: (setattr(tokenizer, "encode_special_tokens", plain), tokenizer.encode(text, add_special_tokens=False).ids)[1]


def test_common_ends_do_not_depend_on_the_pieces():
    rng = np.random.default_rng(3)
    for piece in (1, 2, 3, 7, 1000):
        for _ in range(40):
            a, b = (np.unique(rng.integers(0, 50, rng.integers(0, 40))) for _ in "ab")
            at_a, at_b = token_alignment.common_ends(a, b, piece)
            assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
            cuts = token_alignment.merge_cuts(a, b, piece)
            assert (np.diff(cuts.sum(axis=1)) <= piece + 1).all() and cuts[-1].tolist() == [len(a), len(b)]


def test_alignment_matches_a_plain_merge(docs, empty, library, tokenizer_dir, tmp_path):
    a_file, b_file = (vocabularies.read_file(n, tokenizer_dir) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a_labels, b = vocabularies.byte_tokens(a_file).labels, vocabularies.piece_tokens(b_file)
    want, linked = {}, {}
    for i, text in enumerate(TEXTS):
        data, groups, links = " " + (text or ""), [], []
        a_ids, b_ids = library(data, True), b.encode_plain(text or "")
        if not text or b"".join(b.labels[x] for x in b_ids) != data.encode():
            a_ids, b_ids = [], []
        a_ends, b_ends = (list(itertools.accumulate(len(labels[x]) for x in ids)) for labels, ids in ((a_labels, a_ids), (b.labels, b_ids)))
        x = y = 0
        for end in sorted(set(a_ends) & set(b_ends)):
            u, v = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a_ids[x:u])) + "|" + ",".join(map(str, b_ids[y:v])))
            links.append((a_ids[u - 1], b_ids[v - 1]))
            x, y = u, v
        want[i], linked[i] = (len(a_ids), len(b_ids), ";".join(groups)), links
    often = collections.Counter(p for own in linked.values() for p in own)
    best = {q: max(n for (_, other), n in often.items() if other == q) for _, q in often}

    pair = token_alignment.TokenizerPair.of(a_file, b_file)
    path = str(tmp_path / "aligned")
    token_alignment.align_tokens(docs, pair).write.parquet(path)
    found = token_alignment.score_links(docs.sparkSession.read.parquet(path), pair, len(b.labels)).collect()
    assert {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"]) for r in found} == want
    assert want[7] == want[0] == (0, 0, "") and want[8][0]
    assert {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in found} == {
        i: (len(own), sum(often[p] == best[p[1]] for p in own), sum(often[p] for p in own)) for i, own in linked.items()
    }
    none = token_alignment.align_tokens(empty, pair)
    assert token_alignment.score_links(none, pair, len(b.labels)).count() == 0


def test_packed_sequences_hold_every_token_once(docs, empty, library, tokenizer_dir, tmp_path):
    vocabulary = vocabularies.read_file("byte_bpe_50k.json", tokenizer_dir)
    rows = sequence_packing.pack_documents(docs.repartition(3), vocabulary, str(tmp_path / "cut"), size=256).collect()
    of_doc, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        of_doc[r["doc_id"]].append(r)
        of_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(of_doc) == set(range(len(TEXTS)))
    for i, pieces in of_doc.items():
        ids, pieces = [*library(TEXTS[i] or ""), 0], sorted(pieces, key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces))) and sum(r["length"] for r in pieces) == len(ids)
        assert all(r["length"] == 256 for r in pieces[1:]) and len(pieces) == -(-len(ids) // 256)
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
    for places in of_sequence.values():
        places.sort()
        assert [p[0] for p in places] == [0, *itertools.accumulate(p[1] for p in places[:-1])] and sum(p[1] for p in places) <= 256
    assert len(of_sequence) == -(-sum(r["length"] for r in rows) // 256)
    assert sequence_packing.pack_documents(empty, vocabulary, str(tmp_path / "none")).count() == 0


def test_exchanges_empty_bins_and_keep_all_documents():
    # In bins of ten: a move, one for one, two for one and one for two; then the first twice at once.
    for before, after in (
        ({(5, 3): 1, (2,): 1}, {(5, 3, 2): 1}),
        ({(6, 3): 1, (4,): 1}, {(6, 4): 1, (3,): 1}),
        ({(6, 3): 1, (2, 2): 1}, {(6, 2, 2): 1, (3,): 1}),
        ({(4, 3, 2): 1, (6,): 1}, {(6, 4): 1, (3, 2): 1}),
        ({(5, 3): 2, (2,): 2}, {(5, 3, 2): 2}),
    ):
        assert sequence_packing.local_search(collections.Counter(before), 10) == after
    pick = random.Random(5)
    for _ in range(20):
        lengths = collections.Counter(pick.choice([pick.randint(1, 100), pick.randint(20, 60)]) for _ in range(400))
        before = sequence_packing.greedy_bins(lengths, 100)
        after = sequence_packing.local_search(before, 100)
        total = lambda found: sum((collections.Counter({x: kind.count(x) * n for x in kind}) for kind, n in found.items()), collections.Counter())
        assert total(before) == total(after) == lengths and max(map(sum, after)) <= 100
        assert sum(after.values()) <= sum(before.values())
        assert sum(n * sum(k) ** 2 for k, n in after.items()) >= sum(n * sum(k) ** 2 for k, n in before.items())


def test_conversation_tree_matches_all_prefixes(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "LIST_CHARS", 60)  # lists of three ids are split
    talks = {c: [("user", "hello"), ("assistant", f"answer {c % 3}"), ("user", "x" * (c % 2))][: c % 4] for c in range(1, 40)}
    talks |= {c: [("user", "hello"), ("assistant", "the same")] for c in range(50, 90)} | {95: [("", "")], 96: []}
    rows = [(c, None if i == 0 and c % 2 else i, r or None, t or None, "x") for c, own in talks.items() for i, (r, t) in enumerate(own)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, node string")
    members = collections.defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    want = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = members[node[:-1]][0] if node else None
        want.add((own[0], len(node), parent, len(own), children(node), sum(not children(n) for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = [tuple(r) for r in conversation_tree.prefix_tree(turns, ids).collect()]
    assert len(found) == len(want) and set(found) == want
    assert conversation_tree.prefix_tree(turns.limit(0), ids.limit(0)).count() == 0
