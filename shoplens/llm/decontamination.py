"""Find and remove text of benchmark items in training documents.

The items' words make a suffix automaton. Each document's words pass through it once, and
it tracks how many of the last words also follow one another in some item. Stretches of
``window`` words or more are taken as leaked, and so are whole items of fewer words.

Items and texts are compared by their words alone: runs of digits, letters and characters
beyond ASCII, A-Z in lower case. A NULL or empty text has no words, so such a document is
clean and such an item never found. Repeated items and items with equal ids count once; one
without an id marks words, but isn't listed. Extra columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from shoplens.llm.plain_words import word_bounds, words
from shoplens.llm.suffix_automaton import SuffixAutomaton
from shoplens.llm.tables import stored

WINDOW = 10
#: Words of items in one automaton, which bounds what every executor holds: about 1 kB a word.
AUTOMATON_WORDS = 200_000

SPAN = StructType().add("start", LongType()).add("end", LongType())
LEAKS = StructType().add("n_words", LongType()).add("spans", ArrayType(SPAN)).add("items", ArrayType(StringType()))


def automata(items: DataFrame, window: int = WINDOW, most_words: int = AUTOMATON_WORDS, item_id: str = "item_id", text: str = "text") -> Iterator[SuffixAutomaton]:
    """The items' automata, each of at most ``most_words`` words or one window more.

    Longer items are cut into parts that overlap, so that no run of ``window`` words is lost.
    """
    automaton, size = SuffixAutomaton(window), 0
    for item, content in items.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        found = words(content)
        for at in range(0, max(len(found) - window + 1, 1), most_words):
            part = found[at : at + most_words + window - 1]
            if size and size + len(part) > most_words:
                yield automaton.finish()
                automaton, size = SuffixAutomaton(window), 0
            automaton.add(item, part)
            size += len(part)
    yield automaton.finish()


def _searching(automaton: Broadcast) -> Callable:
    """A function over a column of texts that searches them with the automaton."""

    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = words(text)
                spans, items = automaton.value.search(found)
                rows.append((len(found), [{"start": a, "end": b} for a, b in spans], sorted(items - {None})))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    # Otherwise a filter on the result would search the texts once more.
    return search.asNondeterministic()


@F.pandas_udf(ArrayType(SPAN))
def _union(starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Spans that neither overlap nor touch, from any spans."""

    def union(pairs) -> list[dict]:
        out: list[dict] = []
        for start, end in sorted(pairs):
            if out and start <= out[-1]["end"]:
                out[-1]["end"] = max(out[-1]["end"], end)
            else:
                out.append({"start": start, "end": end})
        return out

    return pd.Series([union(zip(*pair)) for pair in zip(starts, ends)], dtype=object)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, most_words: int = AUTOMATON_WORDS, text: str = "text") -> DataFrame:
    """``row`` (a document's columns) and ``leaks``: its number of words, the ``spans`` of words
    that came from items, and the ``items`` whose windows occur in it, sorted as text.

    Items for one automaton take a single pass without a shuffle. More of them take a pass
    each, and what a pass found is stored before the next, so that memory stays bounded.
    """
    spark = docs.sparkSession
    found = docs.select(F.struct("*").alias("row"))
    passes = 0
    for automaton in automata(items, window, most_words):
        found = stored(found, "leaks") if passes else found
        search = _searching(spark.sparkContext.broadcast(automaton))
        found = found.withColumn(f"leaks_{passes}", search(F.col(f"row.{text}").cast("binary")))
        passes += 1
    if passes == 1:
        return found.withColumnRenamed("leaks_0", "leaks")
    parts = [f"leaks_{i}" for i in range(passes)]
    every = lambda field: F.flatten(F.array(*(F.col(f"{part}.{field}") for part in parts)))
    spans, names = _union(every("spans.start"), every("spans.end")), F.array_sort(F.array_distinct(every("items")))
    return found.select("row", F.struct("leaks_0.n_words", spans.alias("spans"), names.alias("items")).alias("leaks"))


def leaked_words(leaks: str = "leaks") -> Column:
    """How many of a document's words came from items."""
    return F.aggregate(f"{leaks}.spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the words from each start to its end, and without what stands between them."""

    def cut(text: bytes | None, first, last) -> str | None:
        if text is None:
            return None
        kept, at = [], 0
        if len(first):
            begins, stops = word_bounds(text)
            for start, stop in zip(begins[first], stops[last - 1]):
                kept.append(text[at:start])
                at = stop
        return b"".join([*kept, text[at:]]).decode()

    return pd.Series([cut(*row) for row in zip(texts, starts, ends)], dtype=object)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, most_share: float = 0.5, text: str = "text") -> DataFrame:
    """The documents without the stretches that came from items.

    Those of whose words more than ``most_share`` came from items go altogether.
    """
    found = find_leaks(docs, items, window, text=text)
    kept = found.where(leaked_words() <= F.col("leaks.n_words") * F.lit(most_share))
    clean = _cut(F.col(f"row.{text}").cast("binary"), "leaks.spans.start", "leaks.spans.end").alias(text)
    return kept.select(*(clean if c == text else F.col(f"row.`{c}`") for c in docs.columns))
