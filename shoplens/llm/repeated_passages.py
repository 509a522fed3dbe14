"""Remove passages that occur more than once, byte for byte, anywhere in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts elsewhere, in the
same text or another one. Strings never cross texts.

The method is that of suffix arrays built by prefix doubling: rank positions by the
string that starts there, drop those whose rank is unique, and rank the rest again by
longer strings until they are unique or long enough. To rank each byte of the corpus
would need a row for each byte. So the rows are blocks of neighbouring start positions:

1. Each start's anchor is the ``length // 2``-byte string with the least hash among those
   inside its own ``length`` bytes. Equal strings have equal anchors, and neighbours
   mostly share one, so that a block of about ``length // 5`` starts makes one row.
2. A block is ranked by its core, the bytes that all its strings share. If the core is
   unique, none of them repeats. If the whole block, from its first byte to its last,
   occurs again, all of them repeat.
3. Other blocks, at the edges of repeated passages, are cut into smaller ones with longer
   cores and ranked again, down to single starts, whose core is the string itself.

Only one of several equal blocks goes on to the next round, counted as repeated. Groups
are counted with map-side partial sums and joined back, which adaptive execution can
split, so a passage in every document is no hot spot.

Texts themselves are shuffled only where too much is known of them to be sent to every task,
and then only those of which something is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rolling import Stretches
from shoplens.llm.tables import sized, stored, text_of
from shoplens.operators.joins import Measured, join_small

#: Starts in the blocks of each later round.
ROUNDS = (16, 1)
#: Bytes hashed at once; longer texts are cut, with the pieces overlapping.
BUFFER = 1 << 18
#: Most blocks or spans sent to every executor, about 50 bytes each; the texts are shuffled to more of them.
BROADCAST_ENTRIES = 2_000_000
#: Bits in which the keys of texts are marked before a shuffle (16 MB).
MARKS = 1 << 27
BLOCK_SCHEMA = "text_key long, id_key long, first int, last int, anchor int, copies int, core long, whole long"
_BLOCKS = pa.schema(
    [(n, pa.int64()) for n in ("text_key", "id_key")]
    + [(n, pa.int32()) for n in ("first", "last", "anchor", "copies")]
    + [(n, pa.int64()) for n in ("core", "whole")]
)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_blocks(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of starts with one anchor: text number, first start, last start, anchor, core, whole.

    ``data`` holds texts end to end, ``ends`` where each ends; starts count from the
    beginning of ``data``.
    """
    size = length // 2
    low = np.uint64(31)
    stretches = Stretches(data)
    cores = stretches.every(size)
    # The least value of a stretch tells both its hash, in the high bits, and its place.
    placed = ((cores >> low) << low) | np.arange(len(cores), dtype=np.uint64)
    anchors = (_least(placed, length - size + 1) & np.uint64((1 << 31) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    starts = np.flatnonzero(text[: len(anchors)] == text[length - 1 :])
    if not len(starts):
        return tuple(np.empty(0, np.int64) for _ in range(6))
    anchors = anchors[starts]
    new = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(text[starts]) != 0)) + 1
    first, last = starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]]
    anchor = anchors[np.r_[0, new]]
    return text[first], first, last, anchor, cores[anchor], stretches.between(first, last + length)


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
    """Texts in buffers of about ``BUFFER`` bytes: pieces, the text of each, its place in it."""
    parts, numbers, places, size = [], [], [], 0
    for number, data in enumerate(texts):
        for place in range(0, max(1, len(data) - length + 1), BUFFER):
            parts.append(data[place : place + BUFFER + length - 1])
            numbers.append(number)
            places.append(place)
            size += len(parts[-1])
            if size >= BUFFER:
                yield parts, numbers, places
                parts, numbers, places, size = [], [], [], 0
    if parts:
        yield parts, numbers, places


def _scan(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_key, id_key = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            texts = [x for x in batch.column(2).cast(pa.binary()).to_pylist()]
            for parts, numbers, places in _pieces(texts, length):
                ends = np.cumsum([len(x) for x in parts])
                if ends[-1] < length:
                    continue
                part, first, last, anchor, core, whole = anchored_blocks(b"".join(parts), ends, length)
                if not len(part):
                    continue
                number = np.array(numbers)[part]
                shift = np.array(places)[part] - np.r_[0, ends][part]
                columns = [text_key[number], id_key[number], first + shift, last + shift, anchor + shift,
                           np.ones(len(part)), core.view(np.int64), whole.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(c).astype(f.type.to_pandas_dtype())) for c, f in zip(columns, _BLOCKS)], schema=_BLOCKS
                )

    return run


def _cut(length: int, width: int):
    """Cut a text's blocks at multiples of ``width`` starts before their anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, id_key, data, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                stretches = Stretches(data.encode())
                out = [[], [], [], []]
                for b in blocks:
                    near, far = b["anchor"] - b["last"], b["anchor"] - b["first"]
                    edges = np.arange(near // width, far // width + 1) * width
                    out[0].append(b["anchor"] - np.minimum(edges + width - 1, far))
                    out[1].append(b["anchor"] - np.maximum(edges, near))
                    out[2].append(np.full(len(edges), b["anchor"]))
                    out[3].append(np.full(len(edges), b["copies"]))
                first, last, anchor, copies = map(np.concatenate, out)
                # The part that all strings of the full multiple share, so that cut blocks meet whole ones.
                edge = (anchor - last) // width * width
                core = stretches.between(anchor - edge, anchor - edge - width + 1 + length)
                whole = stretches.between(first, last + length)
                columns = [np.full(len(first), text_key), np.full(len(first), id_key), first, last, anchor, copies,
                           core.view(np.int64), whole.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(c).astype(f.type.to_pandas_dtype())) for c, f in zip(columns, _BLOCKS)], schema=_BLOCKS
                )

    return run


def _ranked(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks all of whose strings repeat; one of each kind of block that must be cut further."""
    cores = blocks.groupBy("core").agg(
        F.sum("copies").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most")
    )
    # Counts are stored before they are joined back: adaptive execution then splits the join where many blocks share a core.
    alive = stored(blocks.join(stored(cores.where("n > 1"), "cores"), "core"), "alive")
    alike, mixed = alive.where("least = most"), alive.where("least <> most")
    place = F.struct("text_key", "id_key", "first", "last", "anchor")
    kinds = stored(mixed.groupBy("core", "whole").agg(F.sum("copies").alias("n"), F.min(place).alias("one")), "kinds")
    again = mixed.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    span = ["text_key", "id_key", "first", "last"]
    return alike.select(span).unionByName(again.select(span)), kinds.select("one.*", F.least("n", F.lit(2)).cast("int").alias("copies"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_of(text_col)
    return docs.select(F.xxhash64(text).alias("text_key"), F.xxhash64(F.col(id_col)).alias("id_key"), text.alias("text"))


def _marked(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``texts`` with ``_listed``: true if their keys are among ``keys``, and for a few others."""
    mark = F.pmod(F.xxhash64("text_key", "id_key"), F.lit(MARKS))
    bucket, place = F.floor(mark / 8192).alias("_bucket"), mark % 8192
    marks = keys.select(bucket, (place + 1).alias("_place")).groupBy("_bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return texts.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket", "left").withColumn("_listed", listed).drop("_bucket", "_marks")


def _with_known(texts: DataFrame, known: Measured, how: str = "inner") -> DataFrame:
    """Join texts with what is known of some of them."""
    keys = ["text_key", "id_key"]
    if known.rows <= BROADCAST_ENTRIES:
        return join_small(texts, known, keys, how, BROADCAST_ENTRIES)
    marked = _marked(texts, known.frame)
    found = marked.where("_listed").drop("_listed").join(known.frame, keys, how)
    return found if how == "inner" else found.unionByName(marked.where("not _listed").drop("_listed"), allowMissingColumns=True)


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text_key, id_key, spans``: start and end of each run of bytes to remove, in order."""
    texts = _keyed(docs, id_col, text_col)
    found, open_blocks = _ranked(stored(texts.mapInArrow(_scan(length), BLOCK_SCHEMA), "blocks"))
    for width in ROUNDS:
        wanted = sized(open_blocks.groupBy("text_key", "id_key").agg(F.collect_list(F.struct("first", "last", "anchor", "copies")).alias("blocks")), "wanted", "blocks")
        # Rows equal in id and text each count here, which is right: all of their strings repeat.
        hits = _with_known(texts, wanted).select("text_key", "id_key", "text", "blocks")
        more, open_blocks = _ranked(stored(hits.mapInArrow(_cut(length, width), BLOCK_SCHEMA), "blocks"))
        found = found.unionByName(more)

    @F.pandas_udf("array<struct<start: int, end: int>>")
    def merged(spans: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b} for a, b in _merged(x)] for x in spans], dtype=object)

    span = F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return found.groupBy("text_key", "id_key").agg(F.collect_set(span).alias("spans")).withColumn("spans", merged("spans"))


def _kept(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed and the runs they formed."""
    if spans is None:
        return text, 0, 0
    ends, starts = [0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(ends, starts))
    return kept, len(text) - len(kept), len(spans)


def _with_spans(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """``row``, a struct of the columns of ``docs``, and the ``spans`` to remove from its text."""
    spans = sized(repeated_spans(docs, length, id_col, text_col), "spans", "spans")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(text_of(text_col)).alias("text_key"), F.xxhash64(F.col(id_col)).alias("id_key"))
    return _with_known(keyed, spans, "left")


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its columns, and ``passages``: a struct of the bytes ``kept``
    (binary: a cut may fall inside a character), ``n_removed`` and ``n_spans``.

    NULL and short texts are kept as they are. Rows with one id and different texts are
    different texts; rows that are wholly equal repeat each other. An existing column
    named ``passages`` is replaced.
    """

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_kept(t.encode(), s) for t, s in zip(texts, spans)], columns=["kept", "n_removed", "n_spans"])

    return _with_spans(docs.drop("passages"), length, id_col, text_col).select("row.*", cut(text_of(f"row.{text_col}"), "spans").alias("passages"))


def cut_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text. Characters that a cut splits go whole."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_kept(t.encode(), s)[0].decode(errors="ignore") for t, s in zip(texts, spans)], dtype=object)

    text = cut(text_of(f"row.{text_col}"), "spans").alias(text_col)
    return _with_spans(docs, length, id_col, text_col).select(*(text if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
