"""Text of benchmark items in documents, against a version that compares all windows."""

from __future__ import annotations

import random
import re

import pytest

from shoplens.llm.decontamination import find_leaks, remove_leaks
from shoplens.llm.suffix_automaton import SuffixAutomaton

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
UPPER = {low: high for high, low in LOWER.items()}
DOCS = "doc_id long, text string, leaks string, row string, n_words long"
ITEMS = "item_id long, text string, leaks string"


def plain_words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_leaks(items, words, window):
    """Positions of leaked words and the ids of their items, by comparing every pair of windows."""
    hit, held = set(), set()
    for item_id, item in items:
        size = min(window, len(item))
        for at in range(len(item) - size + 1 if size else 0):
            for start in range(len(words) - size + 1):
                if words[start : start + size] == item[at : at + size]:
                    hit |= set(range(start, start + size))
                    held.add(item_id)
    return hit, held


def test_automaton_finds_the_windows_that_a_plain_search_finds():
    rnd = random.Random(3)
    for _ in range(500):
        letters = rnd.randint(1, 4)
        run = lambda most: [b"%d" % rnd.randint(0, letters) for _ in range(rnd.randint(0, most))]
        window, items, text = rnd.randint(1, 5), [(i, run(12)) for i in range(rnd.randint(0, 5))], run(30)
        automaton = SuffixAutomaton(window)
        for item in items:
            automaton.add(*item)
        spans, held = automaton.finish().search(text)
        assert ({at for a, b in spans for at in range(a, b)}, held) == plain_leaks(items, text, window)


@pytest.fixture(scope="module")
def tables():
    """Made-up items and documents: some hold parts of items in other case and signs."""
    rnd = random.Random(4)
    vocabulary = ["red", "Été", "漢字", "7", "ox", "Stone", "is", "a", "to", "näh"]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, text(rnd.randint(1, 40))) for i in range(4, 34)]
    items += [(40, items[0][1]), items[3], (41, None), (42, "..."), (43, "Unheard"), (None, "no id at all")]
    docs = []
    for i in range(150):
        parts = [text(rnd.randint(0, 30))]
        if i % 3 == 0:
            source = (rnd.choice(items)[1] or "").split()
            at = rnd.randint(0, len(source) // 2)
            parts += ["-".join(source[at : at + rnd.randint(8, 25)]).translate(UPPER), text(5)]
        docs.append((i, ", ".join(parts)))
    docs += [(200, None), (201, ""), (202, "?!"), (203, "x" * 100_000), (204, text(3_000)), (205, docs[0][1]), (205, docs[0][1]), (None, "say: no id, at all")]
    return docs, items


@pytest.mark.parametrize("most_words", [100_000, 150])
def test_leaks_equal_those_of_a_plain_search(spark, tables, most_words):
    docs, items = tables
    found = find_leaks(
        spark.createDataFrame([(*d, "x", None, 1) for d in docs], DOCS), spark.createDataFrame([(*i, "x") for i in items], ITEMS), most_words=most_words
    )
    rows = sorted((r.row.doc_id or -1, r.leaks.n_words, [list(s) for s in r.leaks.spans], r.leaks.items) for r in found.collect())
    split = [(i, plain_words(t)) for i, t in items]
    expected = []
    for doc_id, text in docs:
        words = plain_words(text)
        hit, held = plain_leaks(split, words, 10)
        edges = [[at for at in sorted(hit) if at + step not in hit] for step in (-1, 1)]
        expected.append((doc_id or -1, len(words), [[a, b + 1] for a, b in zip(*edges)], sorted(str(h) for h in held if h is not None)))
    assert rows == sorted(expected)
    assert sum(bool(r[2]) for r in rows) > 20


def test_leaked_stretches_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean = "Nothing of this was ever asked, and so all of it stays."
    docs = [(1, f"Start. {item.title()}! {clean}"), (2, item), (3, clean), (4, None), (5, "")]
    frame = spark.createDataFrame([(*d, "x", "y", 1) for d in docs], DOCS)
    left = remove_leaks(frame, spark.createDataFrame([(1, item, "x")], ITEMS))
    assert left.columns == frame.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"Start. ! {clean}", 3: clean, 4: None, 5: ""}


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS))
    assert find_leaks(docs, spark.createDataFrame([(1, "a b", "x")], ITEMS)).count() == 0
    some = find_leaks(spark.createDataFrame([(1, "a b", "x", "y", 1)], DOCS), items).first()
    assert (some.leaks.n_words, some.leaks.spans, some.leaks["items"]) == (2, [], [])
