"""Prepare a corpus for training: filter, deduplicate and pack its documents.

Each stage takes the documents that the one before it kept, stored as Parquet, so that a
stage that fails can be run again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import packing, quality_rules, repeated_passages, similar_fingerprints
from shoplens.llm.line_index import LineIndex
from shoplens.llm.tables import documents, stored

PASSAGE_BYTES = 400
SEQUENCE_TOKENS = 2048


def _with_text(docs: DataFrame, columns: list[str], text: str, row: str = "") -> DataFrame:
    """The columns of documents, or of their struct ``row.``, with a changed text and its length."""
    new = {"text": F.col(text).alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return docs.select(*(new.get(c, F.col(f"{row}`{c}`")) for c in columns))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that many of them share; none goes, even if nothing is left."""
    index = LineIndex(spark)
    index.add(docs)
    # As a struct, so that no column of the documents has the name of the result.
    found = index.dedup(docs.select(F.struct("*").alias("row")), "row.doc_id", "row.text")
    return _with_text(found, docs.columns, "lines.kept", "row.")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return similar_fingerprints.keep_one_per_group(docs, words=3).select(docs.columns)


def passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated passages."""
    return _with_text(repeated_passages.cut_repeated_passages(docs, PASSAGE_BYTES), docs.columns, "text")


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return packing.pack(docs, SEQUENCE_TOKENS, end=0)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicate documents", near_duplicates),
    ("repeated passages", passages),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
