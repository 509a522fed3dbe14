"""Lines, near duplicates and passages against plain versions that compare everything."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import repeated_passages
from shoplens.llm.components import components
from shoplens.llm.cuckoo import CuckooFilter
from shoplens.llm.line_index import LineIndex
from shoplens.llm.repeated_passages import cut_repeated_passages, remove_repeated_passages, repeated_spans
from shoplens.llm.similar_fingerprints import fingerprint, fingerprint_links, keep_one_per_group, link_keys, near_duplicate_groups
from tests.llm.texts import frame, rows

WHITE = " \t\n\x0b\x0c\r"


def plain_lines(data, min_documents=5, min_characters=40):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(WHITE).translate(lower)
    holders = defaultdict(set)
    for doc_id, text, *_ in data:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_characters and doc_id is not None:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text, *_ in data:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_documents or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


def deduped(index, docs):
    return Counter((r.doc_id, r.lines.kept, r.lines.n_lines, r.lines.n_dropped) for r in index.dedup(docs).collect())


def test_common_lines_go_except_in_the_largest_document(spark):
    data = rows()
    data += [data[7], (None, *data[7][1:])]
    docs = frame(spark, data)
    index = LineIndex(spark, shards=4)
    index.add(docs)
    expected = plain_lines(data)
    assert sum(k[3] for k in expected) > 50
    assert deduped(index, docs) == expected


def test_removed_documents_no_longer_count(spark):
    data = rows(2, 150)
    first, second = data[::2], data[1::2]
    index = LineIndex(spark, shards=3)
    index.add(frame(spark, first))
    index.add(frame(spark, second))
    assert deduped(index, frame(spark, data)) == plain_lines(data)
    index.remove(frame(spark, second))
    assert deduped(index, frame(spark, first)) == plain_lines(first)


def test_keys_stream_past_the_filters(spark):
    data = rows(5, 150)
    docs = frame(spark, data)
    index = LineIndex(spark, shards=2)
    index.add(docs)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch, "7")
    try:
        assert deduped(index, docs) == plain_lines(data)
    finally:
        spark.conf.unset(batch)
    # A group of one shard's keys would have to fit a task's memory.
    keys = spark.createDataFrame([(b"a",)], "key binary")
    assert "CoGroup" not in index.common(keys)._jdf.queryExecution().toString()


def test_the_line_stage_keeps_a_column_named_lines(spark):
    docs = frame(spark, rows(6, 100)).withColumn("lines", F.col("doc_id") * 2)
    found = corpus_pipeline.lines(spark, docs, "")
    assert found.schema == docs.schema
    assert {(r.doc_id, r.lines) for r in found.collect()} == {(r.doc_id, r.lines) for r in docs.collect()}


def test_line_index_of_no_documents(spark):
    index = LineIndex(spark)
    assert index.dedup(frame(spark, rows()[:5])).where("lines.n_dropped > 0").count() == 0
    index.add(frame(spark, []))
    assert index.dedup(frame(spark, [])).count() == 0


def test_cuckoo_filter_keeps_what_was_added_and_forgets_what_was_removed():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 30_000, dtype=np.uint64)
    cuckoo = CuckooFilter()
    for part in np.split(hashes[:20_000], 10):
        cuckoo.add(part)
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert cuckoo.contains(hashes[:20_000]).all()
    assert cuckoo.contains(hashes[20_000:]).mean() < 0.01
    cuckoo.remove(hashes[:10_000])
    assert cuckoo.contains(hashes[10_000:20_000]).all()
    assert cuckoo.contains(hashes[:10_000]).mean() < 0.01


def test_removal_from_a_grown_filter_leaves_all_other_hashes():
    hashes = np.random.default_rng(2).integers(0, 1 << 58, 60_000, dtype=np.uint64) << np.uint64(6) | np.uint64(5)
    cuckoo = CuckooFilter()
    for part in np.split(hashes, [500, 2_000, 8_000, 25_000]):
        cuckoo.add(part)
    assert cuckoo.contains(hashes).all()
    cuckoo.remove(hashes[30_000:])
    assert cuckoo.contains(hashes[:30_000]).all()
    assert cuckoo.contains(hashes[30_000:]).mean() < 0.01


def test_a_hash_added_often_is_removed_as_often():
    cuckoo, same = CuckooFilter(), np.full(20, 1 << 40, np.uint64)
    cuckoo.add(same)
    cuckoo.remove(same[1:])
    assert cuckoo.contains(same[:1]).all()
    cuckoo.remove(same[:1])
    assert not cuckoo.contains(same[:1]).any()


def plain_fingerprint(text, words):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i : i + size]), 42) for i in range(len(found) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, set]) -> dict[int, int]:
    """The smallest id that each fingerprint reaches."""
    best, todo = {}, set(prints)
    while todo:
        group, edge = set(), {todo.pop()}
        while edge:
            group |= edge
            edge = {y for y in todo if any((x ^ y).bit_count() <= 2 for x in edge)}
            todo -= edge
        ids = [i for x in group for i in prints[x] if i is not None]
        best |= dict.fromkeys(group, min(ids) if ids else None)
    return best


def test_near_duplicate_groups(spark):
    data = rows(3, 200)
    data += [data[4], (None, *data[5][1:])]
    prints = defaultdict(set)
    for doc_id, text, *_ in data:
        prints[plain_fingerprint(text, 3)].add(doc_id)
    best = plain_groups(prints)
    expected = Counter((d[0], f"{(p := plain_fingerprint(d[1], 3)):016x}", best[p]) for d in data)
    docs = frame(spark, data)
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == expected
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i, _, c in expected.elements() if i is None or i == c)
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_each_pair_within_two_bits_shares_a_key():
    rnd = random.Random(4)
    base = [rnd.getrandbits(64) for _ in range(500)]
    other = [x ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for x in base]
    sets = []
    for values in (base, other):
        rows_, keys, own = link_keys(np.array(values, np.uint64))
        sets.append([{(k, o) for k, o in zip(keys[rows_ == i].tolist(), own[rows_ == i].tolist())} for i in range(500)])
    for a, b in zip(*sets):
        assert {k for k, _ in a} & {k for k, own in b if own}
        assert max(len(a), len(b)) <= 18


def test_crowded_keys_lose_no_link(spark):
    rnd = random.Random(5)
    centre = rnd.getrandbits(63)
    values = {centre} | {centre ^ (1 << a) ^ (1 << b) for a in range(43, 63) for b in range(43, a)} | {rnd.getrandbits(63) for _ in range(50)}
    links = fingerprint_links(spark.createDataFrame([(x,) for x in values], "print long"))
    assert links.count() < 20 * len(values)
    roots = dict(map(tuple, components(links).collect()))
    groups = plain_groups({x: {x} for x in values})
    assert {x: roots.get(x, x) for x in values} == groups


def test_components_of_a_long_chain(spark):
    order = random.Random(6).sample(range(1000), 300)
    links = spark.createDataFrame([*zip(order, order[1:]), (2000, 2001), (2001, 2001), (2001, 2000)], "a long, b long")
    roots = dict(map(tuple, components(links).collect()))
    assert roots == dict.fromkeys(set(order) - {min(order)}, min(order)) | {2001: 2000}


def plain_passages(data, length):
    texts = [(d[0], (d[1] or "").encode()) for d in data]
    count = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(a < b for a, b in zip(b"\0" + gone, gone))
        out[doc_id, sum(gone), runs, bytes(x for x, g in zip(text, gone) if not g)] += 1
    return out


@pytest.mark.parametrize("length", [30, 100])
def test_repeated_passages(spark, length):
    data = [r if len(r[1] or "") < 9000 else (r[0], r[1][:9000], *r[2:]) for r in rows(length, 120)]
    data += [data[4], (None, *data[5][1:]), (6, *data[9][1:])]
    docs = frame(spark, data)
    expected = plain_passages(data, length)
    found = remove_repeated_passages(docs, length).collect()
    assert Counter((r.doc_id, r.passages.n_removed, r.passages.n_spans, bytes(r.passages.kept)) for r in found) == expected
    cut = cut_repeated_passages(docs, length)
    assert cut.columns == docs.columns
    digest = lambda texts: Counter(hashlib.md5(t.encode()).digest() for t in texts)
    assert digest(r.text for r in cut.collect()) == digest(k[3].decode(errors="ignore") for k in expected.elements())
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_a_copied_text_has_one_span(spark):
    text = " ".join(f"word{i}" for i in range(2000))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "alone " + text[::-1])], "doc_id long, text string")
    assert [[tuple(s) for s in r.spans] for r in repeated_spans(docs, 100).collect()] == [[(0, len(text))]] * 2


def test_repeated_passages_by_shuffles(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BROADCAST_ENTRIES", 0)
    data = [r for r in rows(5, 80) if len(r[1] or "") < 9000]
    found = remove_repeated_passages(frame(spark, data), 100).collect()
    assert Counter((r.doc_id, r.passages.n_removed, r.passages.n_spans, bytes(r.passages.kept)) for r in found) == plain_passages(data, 100)


def test_only_texts_with_marked_keys_are_shuffled(spark):
    texts = spark.range(20000).select(F.xxhash64("id").alias("text_key"), F.xxhash64(F.lit(7), "id").alias("id_key"), "id")
    found = repeated_passages._marked(texts, texts.where("id % 4 = 0"))
    assert found.columns == [*texts.columns, "_listed"]
    listed = {r.id for r in found.where("_listed").collect()}
    assert listed >= set(range(0, 20000, 4)) and len(listed) < 5010


def test_fingerprint_of_few_words():
    assert fingerprint("", 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("One  two", 3) == xxhash.xxh64_intdigest("one two", 42)
