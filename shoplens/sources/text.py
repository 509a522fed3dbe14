"""Raw access-log text files: archived logs and per-interval replay folders.

``read_log_text`` reads any log files back as one row per line. A line ends at
``\\n``; a carriage return right before it belongs to the line break and is
removed, while blank and whitespace-only lines are kept as rows.

A *replay folder* holds one file per fixed arrival interval, under
``start=<epoch seconds>/``, each with its lines in arrival order. The interval start
(``batch_start``) comes from the folder name. ``read_interval_lines_stream`` reads the
files line by line, in splits of any size; a line's position is that of its split in the
file and its own within the split, which ``in_file_order`` adds once a micro-batch is
there. Jobs that need the position (``seq``) in the stream itself, to keep state by it,
take ``read_interval_files_stream``, which reads each file whole.

Files of *stamped lines* hold many intervals each. A line begins with the time at which it
arrived, in microseconds since the Unix epoch, and a blank. ``read_stamped_lines_stream``
takes the interval from there, so that the number of files doesn't grow with that of
intervals. All lines of an interval must be in one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.batching import interval_start
from shoplens.schemas import LINE_SCHEMA

INTERVAL_DIR = "start"


def _strip_cr(value: Column) -> Column:
    return F.regexp_replace(value, r"\r\z", "")


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: one ``value`` row per line."""
    raw = spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(path)
    return raw.select(_strip_cr(F.col("value")).alias("value"))


def file_lines(files: DataFrame) -> DataFrame:
    """Split whole-file rows (``value``, ``_metadata``) into ``batch_start, seq, value``.

    ``seq`` is the zero-based line position in the file; the empty piece after the
    final newline is not a line.
    """
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    pieces = F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    tagged = files.select(_interval_of_file().alias("batch_start"), pieces.alias("_lines"))
    return tagged.select("batch_start", F.posexplode("_lines").alias("seq", "value")).select(
        "batch_start", "seq", _strip_cr(F.col("value")).alias("value")
    )


def read_interval_files(spark: SparkSession, path: str) -> DataFrame:
    """A replay folder as a table: ``batch_start, seq, value``."""
    files = spark.read.schema(LINE_SCHEMA).text(path, wholetext=True).select("value", "_metadata")
    return file_lines(files)


def read_interval_files_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A replay folder as a stream of ``batch_start, seq, value``.

    Each trigger takes the next ``files_per_trigger`` files (oldest first). Every
    file keeps its own ``batch_start``, so jobs that scope by it give the same
    result whether a micro-batch holds one interval or many.
    """
    files = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .text(path, wholetext=True)
        .select("value", "_metadata")
    )
    return file_lines(files)


def _interval_of_file() -> Column:
    return F.timestamp_seconds(F.regexp_extract(F.col("_metadata.file_path"), rf"{INTERVAL_DIR}=(\d+)", 1).cast("long"))


def read_interval_lines_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A replay folder as a stream of ``batch_start, split_start, value``, read line by line.

    ``split_start`` is the place in the file from which the line's split was read.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n").option("maxFilesPerTrigger", files_per_trigger).text(path)
    return lines.select(
        _interval_of_file().alias("batch_start"), F.col("_metadata.file_block_start").alias("split_start"), _strip_cr(F.col("value")).alias("value")
    )


def stamped_line(arrived_at: str = "arrived_at", value: str = "value") -> Column:
    """A line's text behind its time of arrival; if the text has line breaks, each of its lines is stamped."""
    stamp = F.concat(F.unix_micros(arrived_at).cast("string"), F.lit(" "))
    return F.concat(stamp, F.replace(F.coalesce(value, F.lit("")), F.lit("\n"), F.concat(F.lit("\n"), stamp)))


def read_stamped_lines_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Files of stamped lines as a stream of ``batch_start, split_start, value``."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n").option("maxFilesPerTrigger", files_per_trigger).text(path)
    parts = F.split("value", " ", 2)
    return lines.select(
        interval_start(F.timestamp_micros(parts[0].cast("long"))).alias("batch_start"),
        F.col("_metadata.file_block_start").alias("split_start"),
        _strip_cr(parts[1]).alias("value"),
    )


def in_file_order(batch: DataFrame) -> DataFrame:
    """A micro-batch with ``seq``, by which lines of a file sort as they stand in it.

    A split is read by one task from its start to its end, so that the rows' running
    numbers keep its order. Batches that have ``seq`` already stay as they are.
    """
    if "split_start" not in batch.columns:
        return batch
    return batch.withColumn("seq", F.struct("split_start", F.monotonically_increasing_id())).drop("split_start")


def read_socket_lines(spark: SparkSession, host: str, port: int, seconds: int = 5) -> DataFrame:
    """Lines from a TCP socket as a stream of ``batch_start, seq, value``.

    Each line is tagged with its arrival time, which gives its ``seconds``-long
    batch interval and its order. A socket cannot be replayed after a failure,
    so production jobs read a topic or a replay folder instead; this source is
    for demonstrations and debugging.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select(
        interval_start("timestamp", seconds).alias("batch_start"),
        F.unix_micros("timestamp").alias("seq"),
        _strip_cr(F.col("value")).alias("value"),
    )
