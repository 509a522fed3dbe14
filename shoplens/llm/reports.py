"""Each operator over the whole ``documents`` or ``pages`` table of a folder.

Texts and token ids are given as lengths and checksums, which are small enough to compare
between runs and with other implementations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, main_text, packing, piece_lattice, quality_classifier, quality_rules, ranked_search, repeated_passages, similar_fingerprints, token_shards, whitening
from shoplens.llm.line_index import LineIndex
from shoplens.llm.tables import documents, stored, text_of
from shoplens.operators.joins import join_small, measured
from shoplens.sources.workspace import fresh_dir


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    found = quality_rules.judged(documents(spark, tables_dir).select("doc_id", "text", "lang", "source"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("row.doc_id", *(f"stats.{c}" for c in counts), "base_failed", "kept", "distance")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and read each back through the shards' indexes."""
    path = fresh_dir(spark, "token-shards")
    token_shards.write_shards(documents(spark, tables_dir), path, end=2)
    tokens = token_shards.read_tokens(spark, path)
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    pieces = packing.pack(documents(spark, tables_dir), capacity=2048, end=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def lines_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that five or more documents share."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    index = LineIndex(spark)
    index.add(docs)
    return index.dedup(docs).select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return similar_fingerprints.near_duplicate_groups(documents(spark, tables_dir), words=3)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that repeat."""
    found = repeated_passages.remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"), 400)
    size = F.length(F.coalesce("text", F.lit("")).cast("binary")).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), "passages.n_removed", "passages.n_spans", F.sha2("passages.kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(~held_out)
    learned = measured(labels.select("doc_id", F.col("quality").alias("label")))
    model = quality_classifier.train(join_small(docs, learned, ["doc_id"]))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(text_of("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def pieces_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids and decode them again."""
    pieces = piece_lattice.Pieces.read()
    encoded = piece_lattice.encode_pieces(documents(spark, tables_dir), pieces)
    decoded = piece_lattice.decode_pieces(encoded, pieces)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_leaks(documents(spark, tables_dir).select("doc_id", "text"), items)
    n_hit = decontamination.leaked_words()
    return found.select(
        "row.doc_id", "leaks.n_words", n_hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def item_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return ranked_search.search(documents(spark, tables_dir), items)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of each embedding, on a grid of steps of 1/64."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = stored(whitening.usable(table, "embedding").select("vec_id", grid.alias("x")), "grid-vectors")
    found = whitening.fit(vectors, "x", 32)
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums = F.lit(found.centre.n).cast("long"), F.lit(found.centre.sums.tolist())
    # NULL where it doesn't fit into a long.
    squares = F.transform(F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    # In two steps, so that the deviation is computed once for a vector and not for each component.
    once = vectors.select("vec_id", n.alias("n"), deviation.alias("deviation"), found.whitened("x").alias("components"))
    rows = once.select("vec_id", "n", "deviation", F.posexplode("components").alias("place", "whitened"))
    explained = F.element_at(F.lit((found.variances / found.total).tolist()), F.col("place") + 1)
    error = F.lit(whitening.identity_error(vectors, "x", found))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", explained.alias("explained"), error.alias("identity_error"))
