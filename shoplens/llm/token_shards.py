"""Token ids in shards, in ascending order of document ids, with access by document id.

A shard is a row of a Parquet table, so that Spark's commit protocol and any file system
it knows hold it:

- ``payload``: the ids of its documents, one after the other, as little-endian unsigned
  integers of ``width`` bytes: 2 if the vocabulary allows it, else 4;
- ``index``: a minimal perfect hash of the shard's document ids (``key_index``);
- ``slots``: for each number that the hash gives, a 32-bit fingerprint of the document id,
  which tells other ids apart, and where its ids start and end in the payload;
- ``doc_ids``: the document ids in order, to read a whole shard;
- ``part``, ``number``, ``tokens_before`` (in its part), ``n_tokens``, ``first_id`` and
  ``last_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoder, tokenizer_json
from shoplens.llm.key_index import KeyIndex
from shoplens.llm.rolling import mixed
from shoplens.llm.tables import sized, text_of
from shoplens.operators.joins import join_small

SHARD_TOKENS = 1_000_000
TEXTS = 256
SLOT = np.dtype([("print", "<u4"), ("start", "<u8"), ("end", "<u8")])
SHARDS = "part int, number int, tokens_before long, n_tokens long, first_id long, last_id long, width int, doc_ids binary, index binary, slots binary, payload binary"
_FIELDS = pa.schema(
    [("part", pa.int32()), ("number", pa.int32())]
    + [(n, pa.int64()) for n in ("tokens_before", "n_tokens", "first_id", "last_id")]
    + [("width", pa.int32())]
    + [(n, pa.binary()) for n in ("doc_ids", "index", "slots", "payload")]
)


def _prints(ids: np.ndarray) -> np.ndarray:
    return (mixed(ids.view(np.uint64)) >> np.uint64(32)).astype("<u4")


def _shard(ids: list[int], found: list[list[np.ndarray]], part: int, number: int, before: int, width: int) -> pa.RecordBatch:
    texts = [x[0] if len(x) == 1 else np.concatenate(x) for x in found]
    keys, ends = np.array(ids, "<i8"), np.cumsum([len(x) for x in texts])
    index, slots = KeyIndex.of(keys), np.zeros(len(ids), SLOT)
    at = index.find(keys)
    slots["print"][at], slots["end"][at], slots["start"][at] = _prints(keys), ends, np.r_[0, ends[:-1]]
    row = [part, number, before, int(ends[-1]), ids[0], ids[-1], width, keys.tobytes(), index.to_bytes(), slots.tobytes(), np.concatenate(texts).astype(f"<u{width}").tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _FIELDS)], schema=_FIELDS)


def _write(content: str, end: int, special: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(content, special), TaskContext.get().partitionId()
        width = 2 if max(encode.size, end + 1) <= 1 << 16 else 4
        ids, texts, size, before, number, last = [], [], 0, 0, 0, None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                own = some.column(1).to_pylist()
                for row, tokens in zip(zip(some.column(0).to_pylist(), own), encode.encode(own)):
                    if row == last:
                        continue
                    if not last or row[0] != last[0]:
                        if size >= SHARD_TOKENS:
                            yield _shard(ids, texts, part, number, before, width)
                            ids, texts, size, before, number = [], [], 0, before + size, number + 1
                        ids.append(row[0])
                        texts.append([])
                    last = row
                    texts[-1].append(np.append(np.frombuffer(tokens, "<u4"), np.uint32(end)))
                    size += len(texts[-1][-1])
        if ids:
            yield _shard(ids, texts, part, number, before, width)

    return run


def write_shards(docs: DataFrame, path: str, end: int, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", special_tokens: bool = True) -> None:
    """Write the token ids of each document, followed by the id ``end``, to a new folder.

    Document ids are integers. Rows without one aren't written. Different texts with the
    same one are written one after the other in alphabetical order, equal ones once. NULL and empty texts are the end id alone. Names of special tokens in a
    text become these tokens, unless ``special_tokens`` is off.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = texts.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(_write(tokenizer_json(tokenizer), end, special_tokens), SHARDS).write.option("compression", "zstd").parquet(path)


def tokens_at(row: dict, ids: np.ndarray) -> list[np.ndarray | None]:
    """The token ids of documents in one shard, by their ids; None for those it doesn't hold."""
    slots, payload = np.frombuffer(row["slots"], SLOT), np.frombuffer(row["payload"], f"<u{row['width']}")
    at = KeyIndex.from_bytes(row["index"]).find(ids)
    known = (at >= 0) & (slots["print"][at] == _prints(ids))
    return [payload[s["start"] : s["end"]] if ok else None for ok, s in zip(known.tolist(), slots[at])]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def find_tokens(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    """``doc_id, tokens`` of the given documents; ids that no shard holds are missing.

    Only shards whose range holds one of the ids are read.
    """
    wanted = np.array(sorted(set(ids)), "<i8")
    within = F.exists(F.array(*map(F.lit, wanted.tolist())), lambda x: x.between(F.col("first_id"), F.col("last_id"))) if len(wanted) else F.lit(False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = wanted[(wanted >= row["first_id"]) & (wanted <= row["last_id"])]
            found = [(int(i), t.tolist()) for i, t in zip(own, tokens_at(row, own)) if t is not None]
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array([i for i, _ in found], pa.int64()), "tokens": pa.array([t for _, t in found], pa.list_(pa.int32()))})

    return spark.read.schema(SHARDS).parquet(path).where(within).mapInArrow(run, "doc_id long, tokens array<int>")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the shards: ``doc_id``, ``start`` (the ids of all documents before
    it) and ``ids``, little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # One row for each part, of which there are as many as tasks wrote.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids = np.frombuffer(row["doc_ids"], "<i8")
            found = tokens_at(row, ids)
            starts = np.cumsum([0, *map(len, found)])[:-1] + row["tokens_before"]
            for at in range(0, len(ids), TEXTS):
                some = slice(at, at + TEXTS)
                tokens = [x.astype("<u4").tobytes() for x in found[some]]
                yield pa.RecordBatch.from_pydict({"part": pa.array([row["part"]] * len(tokens), pa.int32()), "doc_id": pa.array(ids[some]), "own_start": pa.array(starts[some], pa.int64()), "ids": pa.array(tokens, pa.binary())})

    found = shards.mapInArrow(run, "part int, doc_id long, own_start long, ids binary")
    placed = join_small(found, sized(parts.select("part", before.alias("before")), "parts"), ["part"])
    return placed.select("doc_id", (F.col("before") + F.col("own_start")).alias("start"), "ids")
