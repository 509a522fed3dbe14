"""SentencePiece encoding and decoding as joins with the model's table of pieces.

Texts are cut into words, each with the spaces before it, wherever no piece spans the cut:
before spaces, and between characters that never share a piece, such as letters and signs.
The lattice of a word is found by joins: explode its substrings, up to the longest
piece's length, join them with the table, and group these edges.

1. The ``COMMON_WORDS`` most frequent words are encoded once, and sent to all tasks.
2. Documents are put together from them. Each document's other words go through the
   lattice right behind it, in the same task: nothing is shuffled, and memory doesn't grow
   with the corpus's vocabulary.

The models read here are byte-pair models. Their ids don't come from the path with the
best sum of scores (Viterbi, for unigram models) but from merging neighbours, the best
score first. The path is therefore chosen by merges, over the same edges. Characters
without a piece become the ids of their bytes.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shoplens.llm.tables import text_of

SPACE = "▁"
#: At most so many words, of at most ``STRETCH`` characters, are held by every task.
COMMON_WORDS = 300_000
#: Longer words are exploded in stretches of so many characters.
STRETCH = 200
#: In a document's ids, numbers from here on stand for its words that are not common.
OPEN = 1 << 31
TEXTS = 256


@dataclass(frozen=True)
class Pieces:
    """A model's pieces: text, id and score of ordinary ones, and the id of each byte."""

    table: tuple[tuple[str, int, float], ...]
    bytes: tuple[int, ...]

    @classmethod
    def read(cls, path: str | None = None) -> Pieces:
        """Read a byte-pair model with byte pieces; default: the one in ``TOKENIZER_DIR``."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        ordinary = [i for i in range(model.vocab_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
        table = tuple((model.id_to_piece(i), i, model.get_score(i)) for i in ordinary)
        if any(SPACE in piece.lstrip(SPACE) for piece, *_ in table):
            raise ValueError("a piece of this model spans several words")
        codes = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
        if not all(map(model.is_byte, codes)):
            raise ValueError("this model has no pieces for bytes")
        return cls(table, codes)

    @property
    def longest(self) -> int:
        return max(len(piece) for piece, *_ in self.table)

    @property
    def word(self) -> re.Pattern[str]:
        """Matches one word after the other: spaces, then characters that pieces link to each other, directly or not."""
        linked: dict[str, set[str]] = {}
        for piece, *_ in self.table:
            first, *rest = piece.lstrip(SPACE) or SPACE
            for other in rest:
                one, two = linked.setdefault(first, {first}), linked.setdefault(other, {other})
                if one is not two:
                    one |= two
                    linked.update(dict.fromkeys(two, one))
        # The largest group, the letters, is tried first.
        groups = sorted({"".join(map(re.escape, sorted(g))) for g in linked.values()}, key=len, reverse=True)
        return re.compile(f"{SPACE}*(?:{'|'.join([*(f'[{g}]+' for g in groups), f'[^{SPACE}]'])})|{SPACE}+")


def with_edges(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``words`` with a row for each ``edge``: start (``at`` onwards), length and id of a piece, in one number.

    A word also has a row without an edge if a character is no piece; so has a NULL word.
    """
    # The table is as large as the model's vocabulary, whatever the corpus.
    table = F.broadcast(words.sparkSession.createDataFrame([(p, i) for p, i, _ in pieces.table], "piece string, piece_id long"))
    size = F.length("word")
    # least() skips NULLs, so NULL words need a condition.
    starts = words.withColumn("start", F.explode_outer(F.when(size > 0, F.sequence(F.lit(1), F.least(size, F.lit(STRETCH))))))
    rest = starts.withColumn("rest", F.substring("word", F.col("start"), F.lit(pieces.longest)))
    sizes = F.when(F.length("rest") > 0, F.sequence(F.lit(1), F.length("rest")))
    parts = rest.withColumn("size", F.explode_outer(sizes)).withColumn("piece", F.substring("rest", F.lit(1), F.col("size")))
    joined = parts.join(table, "piece", "left").where("piece_id is not null or size = 1 or word is null")
    edge = F.shiftleft(F.col("at") + F.col("start") - 1, 32) + F.shiftleft(F.col("size").cast("long"), 24) + F.col("piece_id")
    return joined.select(*words.columns, edge.alias("edge"))


class Paths:
    """Chooses paths through lattices."""

    def __init__(self, pieces: Pieces):
        self.codes = pieces.bytes
        self.scores = {i: -score for _, i, score in pieces.table}

    def ids(self, text: str, edges: np.ndarray, ends: list[int]) -> list[bytes]:
        """The ids of each of the words that ``text`` joins, as little-endian 32-bit integers.

        Of all neighbours that make a piece together, those with the best score are merged
        first, and of equal ones the leftmost.
        """
        known = {e >> 24: e & 0xFFFFFF for e in edges.tolist()}
        return [np.array(self._merged(text, a, b, known), "<u4").tobytes() for a, b in zip([0, *ends], ends)]

    def _merged(self, text: str, first: int, last: int, known: dict[int, int]) -> list[int]:
        scores, waiting = self.scores, []
        end = {i: i + 1 for i in range(first, last)}
        before = {i: i - 1 for i in range(first, last + 1)}

        def offer(left: int) -> None:
            middle = end.get(left, last)
            right = end.get(middle)
            if right and (found := known.get(left << 8 | right - left if right - left < 256 else -1)) is not None:
                heapq.heappush(waiting, (scores[found], left, middle, right))

        for i in range(first, last - 1):
            offer(i)
        while waiting:
            _, left, middle, right = heapq.heappop(waiting)
            if end.get(left) == middle and end.get(middle) == right:
                end[left], before[right] = right, left
                del end[middle]
                offer(left)
                offer(before[left])
        ids: list[int] = []
        for start, stop in end.items():
            found = known.get(start << 8 | stop - start)
            ids += [found] if found is not None else [self.codes[b] for b in text[start:stop].encode()]
        return ids


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word, ids`` for distinct ``word`` values of at most ``STRETCH`` characters; ids as little-endian 32-bit integers."""
    paths = Paths(pieces)

    @F.pandas_udf("binary")
    def path(words: pd.Series, edges: pd.Series) -> pd.Series:
        return pd.Series([paths.ids(w, own, [len(w)])[0] for w, own in zip(words, edges)], dtype=object)

    spread = words.repartition(words.sparkSession.sparkContext.defaultParallelism, "word").withColumn("at", F.lit(0).cast("long"))
    edges = with_edges(spread, pieces).groupBy("word").agg(F.collect_list("edge").alias("edges"))
    return edges.select("word", path("word", "edges").alias("ids"))


def frequent_words(texts: DataFrame, word: re.Pattern[str], most: int = COMMON_WORDS) -> DataFrame:
    """The most frequent words of all texts. One that no batch of texts holds twice isn't counted there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for at in range(0, batch.num_rows, TEXTS):
                for text in batch.column("text").slice(at, TEXTS).to_pylist():
                    counts.update(word.findall(text))
            found = [(w, n) for w, n in counts.items() if n > 1 and len(w) <= STRETCH]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(most).select("word")


def encode_pieces(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text", common_words: int = COMMON_WORDS) -> DataFrame:
    """Each row's id and ``ids``, an array. NULL and empty texts have none; repeated rows count each."""
    text = text_of(text_col)
    marked = F.when(text != "", F.concat(F.lit(SPACE), F.replace(text, F.lit(" "), F.lit(SPACE)))).otherwise("")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), marked.alias("text"))
    common = encode_words(frequent_words(texts, pieces.word, common_words), pieces).toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(dict(zip(common["word"].to_pylist(), common["ids"].to_pylist())))
    id_type, id_name = to_arrow_type(docs.schema[id_col].dataType), docs.schema[id_col].dataType.simpleString()
    schema = pa.schema([("row", pa.int64()), ("id", id_type), ("ids", pa.binary()), ("others", pa.list_(pa.string())), ("at", pa.int64()), ("word", pa.string())])
    tail, word = pieces.longest - 1, pieces.word

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with the ids of its common words, and one for each stretch of its others."""
        known = sent.value
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                rows: list[tuple] = []
                for row, id_, text in zip(*(c.to_pylist() for c in batch.slice(first, TEXTS).columns)):
                    words = word.findall(text)
                    others = sorted(set(words).difference(known))
                    places = {w: (OPEN + i).to_bytes(4, "little") for i, w in enumerate(others)}
                    rows.append((row, id_, b"".join([known.get(w) or places[w] for w in words]), others, None, None))
                    for start, w in zip(accumulate(map(len, others), initial=0), others):
                        rows += [(row, None, None, None, start + i, w[i : i + STRETCH + tail]) for i in range(0, len(w), STRETCH)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    parts = texts.mapInArrow(looked_up, f"row long, id {id_name}, ids binary, others array<string>, at long, word string")
    edges = with_edges(parts, pieces).select("row", "id", "ids", "others", "edge")
    paths = Paths(pieces)

    def filled(ids: bytes, others: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The ids, with those of the other words in their places."""
        numbers = np.frombuffer(ids, "<u4")
        if len(others):
            found = paths.ids("".join(others), edges, list(accumulate(map(len, others))))
            parts, at = [], 0
            for place in np.flatnonzero(numbers >= OPEN).tolist():
                parts += [ids[4 * at : 4 * place], found[int(numbers[place]) - OPEN]]
                at = place + 1
            numbers = np.frombuffer(b"".join([*parts, ids[4 * at :]]), "<u4")
        return numbers.astype(np.int32)

    def put_together(texts: list[tuple[dict, list[np.ndarray]]]) -> pa.RecordBatch:
        own = [np.concatenate(edges) for _, edges in texts]
        ids = [filled(text["ids"], text["others"], edges[edges >= 0]) for (text, _), edges in zip(texts, own)]
        return pa.RecordBatch.from_arrays([pa.array([text["id"] for text, _ in texts], id_type), pa.array(ids, pa.list_(pa.int32()))], [id_col, "ids"])

    def completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each text, from its row and its edges, which come right behind it."""
        open_text: list[tuple[dict, list[np.ndarray]]] = []
        for batch in batches:
            rows, edges = batch.column("row").to_numpy(), batch.column("edge").fill_null(-1).to_numpy()
            starts = np.flatnonzero(batch.column("others").is_valid().to_numpy(zero_copy_only=False))
            parts, places = np.split(edges, starts), np.split(rows, starts)
            texts = open_text + [(text, []) for text in batch.take(pa.array(starts)).to_pylist()]
            for (text, own), part, place in zip(texts, parts if open_text else parts[1:], places if open_text else places[1:]):
                if (place != text["row"]).any():
                    raise RuntimeError("edges are apart from their text")
                own.append(part)
            open_text = texts[-1:]
            if texts[:-1]:
                yield put_together(texts[:-1])
        if open_text:
            yield put_together(open_text)

    name = id_col.replace("`", "``")
    return edges.mapInArrow(completed, f"`{name}` {id_name}, ids array<int>")


def decode_pieces(encoded: DataFrame, pieces: Pieces, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text that its ids stand for; ids that stand for none are skipped."""
    texts = {i: piece.replace(SPACE, " ").encode() for piece, i, _ in pieces.table} | {i: bytes([b]) for b, i in enumerate(pieces.bytes)}

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        joined = (b"".join(map(texts.get, () if own is None else own.tolist(), repeat(b""))) for own in ids)
        return pd.Series([x.decode(errors="replace").removeprefix(" ") for x in joined], dtype=object)

    return encoded.withColumn(text_col, decoded(ids_col))
