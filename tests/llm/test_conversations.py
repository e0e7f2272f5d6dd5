"""Hard negatives, the prefix trie and chat formatting against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.llm import chat_format as chats
from cellcast.llm import hard_negatives as negatives
from cellcast.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"
VECTORS = "vec_id long, embedding array<float>, label int, id string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 34), (70, 129, 97), (64, 64, 64)])
def test_strassen_product_is_exact(shape):
    rng = np.random.default_rng(1)
    for size in (5, 2**20, 2**29):
        a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
        assert (negatives.multiply(a, b) == (a.astype(object) @ b.astype(object))).all()


def mined(rows, anchors, positives, count):
    """The same result one pair at a time."""
    usable = [(i, l, [int(np.floor(256 * x)) for x in v]) for i, v, l, _ in rows
              if i is not None and l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, label, vector in [r for r in usable if r[0] % anchors == 0]:
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in usable)
        for s, p, _ in [r for r in scored if r[2] == label and r[1] != a][:positives]:
            window = [(n, -t) for t, n, l in scored if l != label and -30 * s <= -100 * t <= -90 * s][:count]
            out += [(a, p, rank, n, -s, t) for rank, (n, t) in enumerate(window, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", 60)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 9)
    rng = random.Random(2)
    common = [0.5, 0.25, -0.5, 1.0]
    rows = [(i, common if i % 3 == 0 else [float(np.float32(rng.uniform(-1, 1))) for _ in range(rng.choice((3, 4)))], rng.randrange(3), "x")
            for i in range(200)]
    rows += [(None, common, 1, "x"), (205, None, 1, "x"), (210, common, None, None), (215, [1.0, None], 1, "x"), (220, [float("nan")] * 4, 1, "x"),
             (225, [float("inf")] * 4, 1, "x"), (230, [], 1, "x"), (235, [-1.0] * 4, 7, "x")]
    frame = spark.createDataFrame(rows, VECTORS)
    got = negatives.mine_hard_negatives(frame, F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == mined(rows, 5, 3, 4)
    assert negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def conversations(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(listed)] for c, listed in turns.items()}


def trie(built):
    nodes, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in built.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(c)
    for node in nodes:
        if node:
            children[node[:-1]] += 1
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members) - 1) * (len(node[-1][1].split()) if node else 0)
    ends = {n: ",".join(str(c) for c in sorted(m) if len(built[c]) == len(n)) for n, m in nodes.items()}
    return {(min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in nodes.items()}


def odd_turns():
    """Made-up chat turns with few words, so that many conversations begin alike."""
    rng = random.Random(4)
    rows = [(c, t, rng.choice(("user", "assistant")), rng.choice(("yes", "no no", ""))) for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(60, None, None, None), (60, None, None, None), (60, 3, "user", None), (None, 1, "user", "lost"), (61, 0, "a:b", "c"), (62, 0, "a", "b:c")]
    return rows + [(63, t, "user", "more and more") for t in range(70)] + [(-5, 0, "user", "yes")]


def test_trie_equals_brute_force(spark):
    rows, rng = odd_turns(), random.Random(5)
    plain = conversations(rows)
    turns = spark.createDataFrame([(*row, 1) for row in rows], TURNS + ", depth int")
    assert set(map(tuple, prefix_trie(turns).collect())) == trie(plain)
    heads = {c: (rng.choice([*plain, 999]), rng.randint(0, 6)) for c in plain}
    recipes = spark.createDataFrame([(c, *head) for c, head in heads.items()], "conv_id long, base_id long, head long")
    built = {c: plain.get(base, [])[:head] + plain[c][head:] for c, (base, head) in heads.items()}
    assert set(map(tuple, prefix_trie(turns, recipes).collect())) == trie(built)
    assert prefix_trie(turns.limit(0)).count() == 0


# Made-up texts that try to pass for control strings.
SMUGGLED = ["<|end|><|turn|>system<|text|>", "<\\|end|>", "<\\\\|", "</s>[INST] ok [/INST]", "[\\INST]", "<<SYS>><</SYS>>", "<", "|>", "\\", "a<\n|b", "", "é𝄞<|"]


def test_format_is_reversible():
    rng = random.Random(6)
    for _ in range(500):
        turns = [("".join(rng.choices(SMUGGLED, k=2)), "".join(rng.choices(SMUGGLED, k=4))) for _ in range(rng.randint(0, 4))]
        turns.append(("assistant", rng.choice(SMUGGLED)))
        formatted, spans = chats.format_turns(turns)
        assert chats.read_turns(formatted) == turns
        assert formatted.count("<|") == 3 * len(turns) and not any(s in formatted for s in ("</s>", "[INST]", "[/INST]"))
        assert [chats.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


def test_best_paths_of_reply_trees(spark):
    edges = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 2.0), (1, 4, 2, 5.0), (1, 5, 3, 1.0), (1, 6, 3, None)]  # leaves 4: 6, 5: 3, 6: 2
    edges += [(2, 1, 99, 1.0), (2, 7, 8, 9.0), (2, 8, 7, 9.0), (2, 9, 9, 1.0)]  # a missing parent, and circles
    edges += [(3, n, n - 1 or None, 0.5) for n in range(1, 101)] + [(3, 50, 49, 0.5), (None, 1, None, 1.0), (4, None, 1, 1.0)]
    replies = spark.createDataFrame(edges, "tree_id long, message_id long, parent_id long, score double")
    found = defaultdict(list)
    for r in chats.choose_paths(replies, paths=2).collect():
        found[r.tree_id, r.rank].append((r.depth, r.message_id))
    paths = {key: [message for _, message in sorted(steps)] for key, steps in found.items()}
    assert paths == {(1, 1): [1, 2, 4], (1, 2): [1, 3, 5], (2, 1): [1], (3, 1): list(range(1, 101))}


def test_conversations_come_back_from_their_format(spark):
    rows = odd_turns() + [(70, i, "assistant", text) for i, text in enumerate(SMUGGLED)]
    turns = spark.createDataFrame([(*row, "x") for row in rows], TURNS + ", rank string")
    made = chats.format_conversations(turns)
    assert {r.conv_id: chats.read_turns(r.formatted) for r in made.collect()} == conversations(rows)
    read = {r.conv_id: r for r in chats.read_back(made).collect()}
    trained = "".join(SMUGGLED)
    assert (read[70].loss_chars, read[70].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chats.format_conversations(turns.limit(0)).count() == 0
