"""The lattice's ids are those of the SentencePiece library, and give the text back."""

from __future__ import annotations

import os
from collections import Counter

from shoplens.llm.piece_lattice import Pieces, decode_pieces, encode_pieces
from tests.llm.texts import frame, rows


def test_ids_and_texts(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    extra = ["      deep   indent " + " " * 37 + "x", " ", "The quick brown fox can't jump: 12,345 times!", "\U0001f600中文 mixed\ttext", "中文internationalization" * 90]
    data = rows(21, 120) + [(900 + i, t, *[None] * 7) for i, t in enumerate(extra)]
    data.append(data[3])
    pieces = Pieces.read()
    want = Counter((d[0], tuple(model.encode(d[1] or "")), d[1] or "") for d in data)
    for common_words in (300_000, 20):
        found = decode_pieces(encode_pieces(frame(spark, data), pieces, common_words=common_words), pieces).collect()
        assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == want
    assert encode_pieces(frame(spark, []), pieces).count() == 0


def test_words_end_where_no_piece_goes_on():
    words = Pieces.read().word.findall("▁The▁▁end.\nStart▁")
    assert words == ["▁The", "▁▁end", ".", "\n", "Start", "▁"]


def test_texts_are_put_together_without_a_shuffle(spark):
    encoded = encode_pieces(frame(spark, rows(21, 20)), Pieces.read(), common_words=20)
    assert "Exchange hashpartitioning" not in encoded._jdf.queryExecution().executedPlan().toString()
