"""Token shards and packed sequences against the tokenizer itself."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from shoplens.llm.encoding import encoder, tokenizer_json
from shoplens.llm.key_index import KeyIndex
from shoplens.llm.packing import best_fit, pack
from shoplens.llm.token_shards import find_tokens, read_tokens, write_shards
from shoplens.sources.workspace import fresh_dir
from tests.llm.texts import frame, rows


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_words_give_the_tokenizers_ids(plain):
    texts = [r[1] or "" for r in rows(7)]
    found = encoder(tokenizer_json()).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [plain(t) for t in texts]


def test_names_of_special_tokens():
    texts = ["plain", "<|endoftext|>", "a<|endoftext|> b", "", "<|endoftext"]
    ids = [[np.frombuffer(x, "<u4").tolist() for x in encoder(tokenizer_json(), special).encode(texts)] for special in (True, False)]
    assert [50256 in x for x in ids[0]] == [False, True, True, False, False]
    assert not any(50256 in x for x in ids[1]) and len(ids[1][1]) == 7
    assert ids[0][0] == ids[1][0]


def test_key_index_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, 5000))
    index = KeyIndex.from_bytes(KeyIndex.of(keys).to_bytes())
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert KeyIndex.of(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_shards_give_back_all_tokens_in_order(spark, plain):
    data = rows(8)
    path = fresh_dir(spark, "shards")
    write_shards(frame(spark, [*data, data[3], (None, *data[4][1:])]), path, end=2)
    found = sorted(map(tuple, read_tokens(spark, path).collect()))
    expected, start = [], 0
    for doc_id, text, *_ in sorted(data, key=lambda r: r[0]):
        ids = [*plain(text), 2]
        expected.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found == expected
    some = {r.doc_id: r.tokens for r in find_tokens(spark, path, [5, 17, 99999, -1]).collect()}
    assert some == {i: [*plain(data[i][1]), 2] for i in (5, 17)}


def test_all_texts_of_an_id_are_written(spark, plain):
    data = [(1, "one"), (2, "b text"), (2, "a text"), (2, "b text"), (2, None), (3, "three")]
    path = fresh_dir(spark, "shards")
    write_shards(spark.createDataFrame(data, "doc_id long, text string"), path, end=2)
    expected = {1: [*plain("one"), 2], 2: [2, *plain("a text"), 2, *plain("b text"), 2], 3: [*plain("three"), 2]}
    assert {r.doc_id: r.tokens for r in find_tokens(spark, path, [1, 2, 3]).collect()} == expected
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_tokens(spark, path).collect()} == expected


def test_no_documents_make_no_tokens(spark):
    path = fresh_dir(spark, "shards")
    write_shards(frame(spark, []), path, end=2)
    assert read_tokens(spark, path).count() == 0
    assert pack(frame(spark, [])).count() == 0


@pytest.mark.parametrize("parts", [1, 40])
def test_packed_sequences_hold_every_token_without_gaps(spark, plain, parts):
    data = rows(9)
    data.append(data[3])
    capacity = 512
    pieces = pack(frame(spark, data).repartition(parts), capacity).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids[p.doc_id].append((p.piece, p.start, p.length, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    total = 0
    for doc_id, text, *_ in data:
        whole = np.array([*plain(text), 0], "<u4").tobytes()
        own = sorted(set(ids[doc_id]))
        assert b"".join(x[3] for x in own) == whole
        assert [x[1] for x in own] == [0, *np.cumsum([x[2] for x in own])[:-1].tolist()]
        assert len(own) == max(1, -(-len(whole) // 4 // capacity))
        total += len(whole) // 4
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    # Each task may leave a sequence that nothing left over fits.
    assert len(sequences) <= 1.02 * total / capacity + 1 + parts / 2


def test_best_fit_fills_the_tightest_room():
    bins, offsets = best_fit(np.array([6, 5, 4, 5, 3]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 2]
    assert offsets.tolist() == [0, 0, 6, 5, 0]
