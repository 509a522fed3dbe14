"""Pack tokenized documents into training sequences of a fixed length, with little padding.

1. Tasks encode their documents and pack them in blocks, best fit first: longest pieces
   first, each into the fullest sequence that has room.
2. Sequences with room left are themselves items for the next round. Blocks of
   neighbouring tasks, ``FAN`` at a time, merge their leftovers, again best fit, until one
   group is left. Each passes on its ``PASSED`` emptiest sequences, more than its merging
   partners could use; the others are done.

Token ids stay where the first step wrote them. Only numbers of sequences move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shoplens.llm.encoding import encoder, tokenizer_json
from shoplens.llm.tables import sized, stored, text_of
from shoplens.operators.joins import join_small

BLOCK_TOKENS = 2_000_000
FAN = 16
PASSED = 256
TEXTS = 256


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it for each size, placed from the largest to the smallest."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r: there is a bin with r places left
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = open_rooms >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_rooms &= ~(1 << left)
        else:
            left, chosen = capacity, count
            count += 1
        bins[item], offsets[item] = chosen, capacity - left
        left -= size
        if left:
            room[left].append(chosen)
            open_rooms |= 1 << left
    return bins, offsets


def _cut(ids: bytes, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after a first that may be shorter."""
    size = len(ids) // 4
    first = size % capacity or min(size, capacity)
    return [(0, first), *((at, capacity) for at in range(first, size, capacity))]


def _packed_blocks(content: str, capacity: int, end: int, id_type: pa.DataType, special: bool):
    stop = np.array([end], "<u4").tobytes()
    schema = pa.schema([("id", id_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("block", pa.int64()), ("bin", pa.int64()), ("offset", pa.int64())])

    def block(rows: list[tuple], number: int) -> Iterator[pa.RecordBatch]:
        bins, offsets = best_fit(np.array([r[3] for r in rows]), capacity)
        for at in range(0, len(rows), 2048):
            some = slice(at, at + 2048)
            columns = [*zip(*rows[some]), np.full(len(rows[some]), number), bins[some], offsets[some]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(content, special).encode, TaskContext.get().partitionId() << 16
        rows, tokens = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += stop
                    rows += [(doc, i, start, size, ids[4 * start : 4 * (start + size)]) for i, (start, size) in enumerate(_cut(ids, capacity))]
                    tokens += len(ids) // 4
                    if tokens >= BLOCK_TOKENS:
                        yield from block(rows, number)
                        rows, tokens, number = [], 0, number + 1
        if rows:
            yield from block(rows, number)

    return run


MEMBERS = "array<struct<block:long,bin:long,shift:long>>"


def _merge(capacity: int):
    """Best fit over a group's leftover sequences; ``open`` marks those for the next round."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["node", "fill"], kind="stable").reset_index(drop=True)
        bins, offsets = best_fit(group["fill"].to_numpy(), capacity)
        merged: dict[int, list] = {}
        fill: dict[int, int] = {}
        for bin_, offset, size, members in zip(bins.tolist(), offsets.tolist(), group["fill"], group["members"]):
            merged.setdefault(bin_, []).extend({"block": m["block"], "bin": m["bin"], "shift": m["shift"] + offset} for m in members)
            fill[bin_] = fill.get(bin_, 0) + size
        out = pd.DataFrame({"node": group["up"].iloc[0], "fill": fill.values(), "members": merged.values()})
        return out.assign(open=(out["fill"].rank(method="first") <= PASSED) & (out["fill"] < capacity))

    return run


def _merged_sequences(packed: DataFrame, capacity: int) -> DataFrame:
    """``block, bin, sequence, shift`` of the sequences that later rounds have joined."""
    bins = packed.groupBy("block", "bin").agg(F.sum("length").alias("fill")).where(F.col("fill") < capacity)
    order = F.row_number().over(Window.partitionBy("block").orderBy("fill", "bin"))
    member = F.struct("block", "bin", F.lit(0).cast("long").alias("shift"))
    level = stored(
        bins.withColumn("order", order).where(F.col("order") <= PASSED).select(
            F.shiftright("block", 16).alias("node"), "fill", F.array(member).alias("members"), F.lit(True).alias("open")
        ),
        "leftovers",
    )
    done = level.where("not open")
    while True:
        top = level.where("open").agg(F.max("node")).first()[0]
        up = level.where("open").withColumn("up", F.floor(F.col("node") / FAN))
        level = stored(up.groupBy("up").applyInPandas(_merge(capacity), f"node long, fill long, members {MEMBERS}, open boolean"), "leftovers")
        done = done.unionByName(level.where("not open"))
        if not top:
            break
    joined = done.unionByName(level.where("open")).where(F.size("members") > 1)
    first = F.col("members")[0]
    return joined.select(F.explode("members").alias("m"), _sequence(first["block"], first["bin"]).alias("sequence")).select("m.*", "sequence")


def _sequence(block: Column, number: Column) -> Column:
    return F.shiftleft(block, 20) + number


def pack(
    docs: DataFrame, capacity: int = 2048, end: int = 0, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", special_tokens: bool = True
) -> DataFrame:
    """Pieces of documents in sequences of at most ``capacity`` tokens.

    Columns: the document's id, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``, its place there. Each document ends with the id ``end``. Only documents
    longer than a sequence are cut; the first piece may be shorter than the others.
    NULL and empty texts are the end id alone. Repeated rows are packed each. Names of special
    tokens in a text become these tokens, unless ``special_tokens`` is off.
    """
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids binary, block long, bin long, offset long"
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col))
    packed = stored(texts.mapInArrow(_packed_blocks(tokenizer_json(tokenizer), capacity, end, id_type, special_tokens), schema), "packed")
    merged = sized(_merged_sequences(packed.drop("ids"), capacity), "merged")
    placed = join_small(packed, merged, ["block", "bin"], "left")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids",
        F.coalesce("sequence", _sequence(F.col("block"), F.col("bin"))).alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
