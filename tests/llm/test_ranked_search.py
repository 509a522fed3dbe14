"""The best documents for each query, against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shoplens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, rank string, score string, item_id string"


def plain_search(docs, items, k):
    terms = lambda text: [t.translate(LOWER) for t in TERM.findall(text or "")]
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n // length
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def tables():
    """Made-up documents, some of them equal, and queries from the same words."""
    rnd = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("ru", "Té", "漢", "ox", "9") for b in range(60)]
    text = lambda n: rnd.choice([" ", ", ", "-"]).join(rnd.choice(vocabulary[: rnd.choice([20, 300])]) for _ in range(n))
    docs = [(i * 7 % 901, text(rnd.randint(0, 60))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, text(30_000)), (2004, "x" * 100_000), (None, docs[5][1]), docs[6], docs[6]]
    items = [(i, text(rnd.randint(1, 25))) for i in range(30)] + [(30, None), (31, "..."), (32, "unheard"), (33, docs[5][1]), (33, docs[6][1]), (None, "ru1 ox2")]
    return docs, items


@pytest.mark.parametrize("most_terms", [100_000, 90])
def test_best_documents_equal_those_of_a_plain_search(spark, tables, most_terms):
    docs, items = tables
    frame = spark.createDataFrame([(*d, "x", None, "y") for d in docs], DOCS).repartition(5)
    found = ranked_search.search(frame, spark.createDataFrame(items, "item_id int, text string"), most_terms=most_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain_search(docs, items, 10)


def test_bounds_are_never_below_scores(tables):
    docs, items = tables
    queries = ranked_search.Queries()
    for item_id, text in items[:30]:
        queries.add(item_id, set(ranked_search.words(text.encode())))
    queries.weigh(900, 30_000, {i: 1 + i % 50 for i in range(len(queries.numbers))})
    impacts = ranked_search.Impacts([(t or "").encode() for _, t in docs], queries)
    every = ranked_search.np.arange(len(docs))
    for terms in queries.terms:
        assert (impacts.bounds(terms) >= impacts.scores(every, terms)).all()


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(docs, items.where("item_id > 1")).columns == ["item_id", "rank", "doc_id", "score"]
