"""Ranked search, exact search and the conversation tree against brute force. All inputs are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import exact_search, filters
from shelfwise.llm.conversation_tree import conversation_tree
from shelfwise.llm.exact_search import exact_top_k
from shelfwise.llm.ranked_search import best_of_lists, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def nearest(rows, k):
    whole = {i: np.floor(np.array(v, float) * 64).astype(int) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_exact_search_matches_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(1)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(60)] + [(400, None), (420, []), (440, [1.0, None]), (460, [float("nan")] * 8), (480, [float("inf")] * 8),
                                                         (None, rows[1][1]), (500, [0.5, 0.5]), (501, [0.1, 0.2]), (502, [0.0] * 8)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + rows[:5]], "vec_id long, embedding array<float>, SCORE string").repartition(3)
    exact = [(i, [float(np.float32(x)) if x is not None else None for x in v] if v else v) for i, v in rows]
    monkeypatch.setattr(exact_search, "BLOCK", 64)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(exact_search, "SCANNED", 100)
    monkeypatch.setattr(exact_search, "CELLS", 8)  # coarse cells leave many vectors to read
    got = exact_top_k(df, F.col("vec_id") % 20 == 0, k=5)
    assert {tuple(r) for r in got.collect()} == nearest(exact, 5)
    assert not exact_top_k(df.limit(0), F.lit(True)).collect()


def ranked(texts, query, k):
    docs = {i: Counter(TERM.findall(ascii_lower(t))) for i, t in texts}
    docs = {i: c for i, c in docs.items() if c}
    n, total, held = len(docs), sum(map(Counter.total, docs.values())), Counter(t for c in docs.values() for t in c)
    scores = []
    for i, c in docs.items():
        m = 25 + 75 * c.total() * n // total
        score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t, times in Counter(TERM.findall(ascii_lower(query))).items() if c[t])
        scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s]


def test_ranked_search_matches_brute_force(spark):
    draw = random.Random(2)
    vocabulary = [f"w{int(draw.expovariate(0.05))}" for _ in range(2000)]
    texts = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 60)))) for i in range(400)]
    texts += [(400 + i, texts[3][1]) for i in range(30)] + [(500, None), (501, ""), (502, " .,!"), (503, "grÖße W1 w1 " * 5000)]
    queries = {"a": texts[3][1], "b": "w1 w1 w2 grÖße", "c": "unknown", "d": None, "e": " ".join(vocabulary), None: "w5 w6"}
    documents = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([*queries.items(), ("a", queries["a"])], "item_id string, text string")
    got = defaultdict(list)
    for r in rank_documents(documents, asked).orderBy("rank").collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert got == {i: found for i, q in queries.items() if (found := ranked(texts, q, 10))}
    assert not rank_documents(documents.limit(0), asked).collect() and not rank_documents(documents, asked.limit(0)).collect()


def test_reading_lists_ends_with_the_true_best():
    draw = np.random.default_rng(3)
    for _ in range(50):
        gains = draw.integers(0, 20, (4, 500)) * draw.integers(0, 2, (4, 500))
        lists = [np.flatnonzero(g)[np.argsort(-g[g > 0], kind="stable")] for g in gains]
        ids = draw.permutation(500)
        best, score = best_of_lists(lists, [g[x] for g, x in zip(gains, lists)], 500, ids, 10)
        total = gains.sum(0)
        assert best.tolist() == np.lexsort((ids, -total))[:10].tolist() and score.tolist() == total[best].tolist()


def tree(conversations):
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k in members:
        for depth in range(len(k) + 1):
            leaves[k[:depth]] += not children[k]
            saved[k[:depth]] += (len(members[k]) - 1) * len(k[-1][1].encode()) if k else 0
    return {(m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
             hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(k)).encode()).hexdigest()) for k, m in members.items()}


def test_conversation_tree_matches_brute_force(spark):
    draw = random.Random(4)
    trunk = [("user", f"turn {k} ä") for k in range(40)]
    conversations = {c: trunk[:draw.randint(0, 40)] + [("assistant", draw.choice("abc"))] * draw.randint(0, 3) for c in range(60)}
    conversations |= {100 + c: trunk[:3] for c in range(50)} | {200: [("", ""), ("", "x")], 201: [("", "")], 202: []}
    rows = [(c, turn if turn or c != 200 else None, role or None, text or None, 0) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert {tuple(r) for r in conversation_tree(turns, ids).collect()} == tree(conversations)
    assert not conversation_tree(turns.limit(0)).collect()


def test_frequent_keys_are_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(filters, "FEW_ROWS", 10)
    monkeypatch.setattr(filters, "LARGE_SHARE", 1 / 5)
    rows = spark.range(100).selectExpr("id", "if(id < 70, 0, id % 7) AS key")
    facts = spark.createDataFrame([(k, f"fact {k}") for k in range(6)], "key long, fact string")
    counts = rows.groupBy("key").agg(F.count("*").alias("n"))
    joined = filters.spread_join(rows, facts, ["key"], counts, 100)
    assert sorted(map(tuple, joined.select("id", "key", "fact").collect())) == sorted(
        map(tuple, rows.join(facts, "key").select("id", "key", "fact").collect()))
