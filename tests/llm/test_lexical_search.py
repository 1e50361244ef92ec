"""Ranked search compared with scores worked out document by document."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tunefair.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, queries, k):
    counted = [(i, Counter(terms_of(t))) for i, t in docs if i is not None]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for q, text in queries:
        asked[q] |= set(terms_of(text))
    found = set()
    for q, terms in asked.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            scores += [(-s, i)] if s > 0 else []
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("words, k", [(30, 3), (2000, 10)])
def test_ranking_equals_brute_force(spark, monkeypatch, words, k):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 150)
    rng = random.Random(words)
    names = [f"{'Wé' if i % 3 else 'w'}{i}" for i in range(words)]
    pick = lambda n: rng.choices(names, [1 / (i + 1) for i in range(words)], k=n)
    docs = [(i, rng.choice([" ", "-", "\n"]).join(pick(rng.randrange(1, 80)))) for i in range(3000)]
    docs += [(5000 + i, docs[i % 7][1]) for i in range(40)] + [(6000, None), (6001, ""), (6002, "!?"), (6003, " ".join(pick(20_000))), (None, docs[0][1])]
    queries = [(i, " ".join(pick(rng.randrange(1, 25)))) for i in range(30)] + [(i, docs[i][1]) for i in range(3, 8)] + [(90, None), (91, "nowhere"), (None, names[5])]
    rng.shuffle(docs)
    index = lexical_search.build_index(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)).cache()
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
    got = [tuple(r) for r in lexical_search.search(index, asked, k).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(docs, queries, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([("x", "b c")], "item_id string, text string")
    index = lexical_search.build_index(docs)
    assert [r["doc_id"] for r in lexical_search.search(index, asked).collect()] == [1]
    assert lexical_search.search(index, asked.limit(0)).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), asked).count() == 0
