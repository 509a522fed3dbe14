"""Incremental removal of lines that many documents share.

``LineIndex`` keeps two things under one folder. The reference table has a row for each
line key and document, +1 when the document was added and -1 when it was removed; it is
exact and tells how many documents hold a key and which is the largest. The cuckoo
filters, one for each shard of the keys, hold the keys that are common just now. They
answer for most lines of new documents without a look at the reference table, and since
they support deletion, taking documents out again restores the earlier state.

A line's key is a 128-bit hash of the line without white space at its ends and with A-Z
in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.cuckoo import CuckooFilter
from shoplens.llm.tables import sized, stored, text_of
from shoplens.operators.joins import join_small
from shoplens.sources.workspace import fresh_dir

FILTERS = "shard int, data binary"
WHITE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_characters: int) -> bytes | None:
    """The key of a line, or None if it has too few characters to count."""
    import xxhash

    line = line.strip(WHITE)
    if len(line) < min_characters or (len(line) < 4 * min_characters and len(line.decode()) < min_characters):
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _without(text: str, dropped, min_characters: int) -> tuple[str, int, int]:
    """A text without the lines whose keys are ``dropped``, its lines, and how many went."""
    if dropped is None or not len(dropped):
        return text, text.count("\n") + 1, 0
    dropped = {bytes(x) for x in dropped}
    lines = text.encode().split(b"\n")
    kept = [x for x in lines if line_key(x, min_characters) not in dropped]
    return b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)


class LineIndex:
    """Lines of at least ``min_characters`` that at least ``min_documents`` documents hold.

    ``path`` is a new folder that the cluster shares (default: one in its work folder).
    Choose ``shards`` so that one filter, five to twelve bytes a common key, fits a task.
    Rows with the same id are one document. Documents without an id never count.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, min_documents: int = 5, min_characters: int = 40, shards: int = 64):
        self.spark, self.path = spark, path or fresh_dir(spark, "line-index")
        self.min_documents, self.min_characters, self.shards = min_documents, min_characters, shards
        self.version = 0
        self.reference_schema = None

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        self._change(docs, 1, id_col, text_col)

    def remove(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take out documents, given with the texts with which they were added."""
        self._change(docs, -1, id_col, text_col)

    def _lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """``id, key``: the distinct keys of each row's long lines."""
        least = self.min_characters

        @F.pandas_udf("array<binary>")
        def keys(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: list({k for x in t.encode().split(b"\n") if len(x) >= least and (k := line_key(x, least))}))

        return docs.select(F.col(id_col).alias("id"), F.explode(keys(text_of(text_col))).alias("key"))

    def _shard(self, key: str = "key") -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.shards)).cast("int")

    def _references(self) -> DataFrame:
        return self._read(*range(1, self.version + 1))

    def _read(self, *versions: int) -> DataFrame:
        return self.spark.read.schema(self.reference_schema).parquet(*(f"{self.path}/references/{v}" for v in versions))

    def _filters(self) -> DataFrame:
        if not self.version:
            return self.spark.createDataFrame([], FILTERS)
        return self.spark.read.schema(FILTERS).parquet(f"{self.path}/filters/{self.version}")

    def _change(self, docs: DataFrame, change: int, id_col: str, text_col: str) -> None:
        old, new = self._filters(), self.version + 1
        lines = self._lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col).distinct()
        rows = lines.select("key", "id", F.lit(change).alias("change"), F.lit(new).alias("version"))
        rows.write.parquet(f"{self.path}/references/{new}")
        self.version, self.reference_schema = new, rows.schema
        references = self._references()
        if new > 1:
            touched = self._read(new).select("key").distinct()
            references = references.join(touched, "key", "left_semi")
        holders = references.groupBy("key", "id").agg(
            F.sum("change").alias("now"), F.sum(F.when(F.col("version") < new, F.col("change")).otherwise(0)).alias("before")
        )
        counts = holders.groupBy("key").agg(F.count_if(F.col("now") > 0).alias("now"), F.count_if(F.col("before") > 0).alias("before"))
        is_common, was_common = F.col("now") >= self.min_documents, F.col("before") >= self.min_documents
        moved = counts.where(is_common != was_common).select(self._shard().alias("shard"), F.xxhash64("key").alias("hash"), is_common.alias("added"))

        def update(state: pd.DataFrame, moves: pd.DataFrame) -> pd.DataFrame:
            cuckoo = CuckooFilter.from_bytes(state["data"].iloc[0] if len(state) else None)
            hashes, added = moves["hash"].to_numpy(np.int64).view(np.uint64), moves["added"].to_numpy(bool)
            cuckoo.remove(hashes[~added])
            cuckoo.add(hashes[added])
            shard = (state if len(state) else moves)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "data": [cuckoo.to_bytes()]})

        filters = old.groupBy("shard").cogroup(moved.groupBy("shard")).applyInPandas(update, FILTERS)
        filters.write.parquet(f"{self.path}/filters/{new}")

    def common(self, keys: DataFrame) -> DataFrame:
        """``key, largest``: which of these distinct keys are common, and the largest id that holds each."""

        def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shard, cuckoo = None, CuckooFilter()
            for batch in batches:
                for number, rows in batch.groupby("shard"):
                    asked = rows["data"].isna()
                    if not asked.all():
                        shard, cuckoo = number, CuckooFilter.from_bytes(rows.loc[~asked, "data"].iloc[0])
                    if number == shard:
                        some = rows[asked]
                        yield some.loc[cuckoo.contains(some["hash"].to_numpy(np.int64).view(np.uint64)), ["key"]]

        if not self.version:
            return keys.select("key", F.lit(None).cast("long").alias("largest")).limit(0)
        # Keys stream past their shard's filter, which is sorted before them. Where there are
        # more tasks than shards, each shard's keys are dealt out in slices.
        slices = -(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.shards)
        none = F.lit(None).cast("binary")
        asked = keys.select(self._shard().alias("shard"), F.xxhash64("key").alias("hash"), "key", none.alias("data"))
        asked = asked.withColumn("slice", F.pmod(F.shiftright("hash", 16), F.lit(slices)).cast("int"))
        filters = self._filters().select("shard", F.lit(0).cast("long").alias("hash"), none.alias("key"), "data", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
        dealt = asked.unionByName(filters).repartition("shard", "slice").sortWithinPartitions("shard", "slice", F.col("data").isNull())
        likely = dealt.select("shard", "hash", "key", "data").mapInPandas(passing, "key binary")
        holders = join_small(self._references(), sized(likely, "likely"), ["key"], "left_semi").groupBy("key", "id").agg(F.sum("change").alias("n"))
        counts = holders.where("n > 0").groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("largest"))
        return counts.where(F.col("n") >= self.min_documents).select("key", "largest")

    def dedup(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Every row of ``docs`` with its columns, and ``lines``: a struct of the text ``kept``,
        ``n_lines`` before and ``n_dropped``.

        Common lines stay only in the largest id that holds them. NULL and empty texts are
        one empty line. An existing column named ``lines`` is replaced.
        """
        least = self.min_characters
        lines = stored(self._lines(docs, id_col, text_col), "lines")
        common = sized(self.common(lines.select("key").distinct()), "common")
        gone = join_small(lines, common, ["key"]).where("id is null or id <> largest")
        drops = sized(gone.groupBy(F.xxhash64("id").alias("id_key")).agg(F.collect_set("key").alias("dropped")), "drops", "dropped")
        keyed = docs.drop("lines").select(F.struct("*").alias("row"), F.xxhash64(id_col).alias("id_key"))

        @F.pandas_udf("kept string, n_lines long, n_dropped long")
        def cut(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            for texts, dropped in parts:
                yield pd.DataFrame([_without(t, d, least) for t, d in zip(texts, dropped)], columns=["kept", "n_lines", "n_dropped"])

        text = text_of(f"row.{text_col}")
        return join_small(keyed, drops, ["id_key"], "left").select("row.*", cut(text, "dropped").alias("lines"))
