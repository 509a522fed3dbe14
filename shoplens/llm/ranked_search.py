"""Search all documents for the best matches of each query, by the weights of shared terms.

A term's impact on a document rises with its count in the document and its rarity, and falls
with the document's length; a document's score is the sum over the query's terms. Scores are
whole numbers, so equal ones are ties, which the smaller document id wins.

Every document's impacts are folded into a sketch of ``SKETCH`` numbers: each term has a place
in it by its number, and the place keeps the largest impact. The sum of a query's places is
never below the score. Documents are scored exactly in order of this bound, until the bound
shows that no other document can be among the best.

Terms are runs of digits, letters and characters beyond ASCII, A-Z in lower case. NULL and
empty texts have none, so such documents and queries are never found and find nothing, and
they don't count for the statistics. Repeated rows are documents of their own and take ranks
of their own. Documents without an id come last among equals. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shoplens.llm.plain_words import words

SKETCH = 512
#: Documents whose sketches are in memory at once, and those scored exactly at a time.
BLOCK, STEP = 4096, 32
#: Distinct terms of the queries that are answered in one pass; more queries take more passes.
PASS_TERMS = 200_000
NO_ID = np.iinfo(np.int64).max


class Queries:
    """Queries that are answered together, with the weights of their terms."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.items: list = []
        self.terms: list[np.ndarray] = []

    def add(self, item, terms: set[bytes]) -> None:
        self.items.append(item)
        self.terms.append(np.array([self.numbers.setdefault(t, len(self.numbers)) for t in sorted(terms)]))

    def weigh(self, documents: int, length: int, holders: dict[int, int]) -> None:
        """Take the number of documents, of all their terms, and of the documents with each term."""
        self.documents, self.length = documents, length
        held = np.array([holders.get(i, 0) for i in range(len(self.numbers))], np.float64)
        self.weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)


def query_passes(queries: DataFrame, item_id: str = "item_id", text: str = "text", most_terms: int = PASS_TERMS) -> Iterator[Queries]:
    """The queries that have terms, in groups that are answered together."""
    some = Queries()
    for item, content in queries.select(item_id, F.col(text).cast("binary")).toLocalIterator():
        terms = set(words(content))
        if terms:
            if some.items and len(some.numbers) + len(terms) > most_terms:
                yield some
                some = Queries()
            some.add(item, terms)
    if some.items:
        yield some


def _counts(texts: list[bytes | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms; then text, term number and count of the query terms in it."""
    split = [words(t) for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    terms = np.fromiter(map(numbers.get, chain.from_iterable(split), repeat(-1)), np.int64, int(sizes.sum()))
    keys = np.repeat(np.arange(len(texts)), sizes) * len(numbers) + terms
    keys, counts = np.unique(keys[terms >= 0], return_counts=True)
    return sizes, *np.divmod(keys, max(len(numbers), 1)), counts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes | None]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False), part.column(1).to_pylist()


def _statistics(docs: DataFrame, queries: Queries) -> None:
    """Count documents, terms and each query term's documents, summed on the executors."""
    sent = docs.sparkSession.sparkContext.broadcast(queries.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two are the number of documents with terms and of their terms.
        total = np.zeros(len(sent.value) + 2, np.int64)
        for _, texts in _blocks(batches):
            sizes, _, terms, _ = _counts(texts, sent.value)
            total[:-2] += np.bincount(terms, minlength=len(sent.value))
            total[-2:] += np.count_nonzero(sizes), sizes.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    summed = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in summed.toLocalIterator()}
    n = len(queries.numbers)
    queries.weigh(found.get(n, 0), found.get(n + 1, 0), found)


class Best:
    """The ``k`` best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.empty(0, np.int64)

    def may_enter(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if len(self.scores) < self.k:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores > 0
        scores, ids = np.r_[self.scores, scores[some]], np.r_[self.ids, ids[some]]
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


class Impacts:
    """The query terms' impacts on a block of documents, and the documents' sketches."""

    def __init__(self, texts: list[bytes | None], queries: Queries):
        sizes, doc, term, count = _counts(texts, queries.numbers)
        norms = 10 + (90 * sizes * queries.documents) // max(queries.length, 1)
        self.width = len(queries.numbers)
        self.keys = doc * self.width + term
        self.values = queries.weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * norms[doc]))
        self.sketches = np.zeros((SKETCH, len(texts)), np.int64)
        np.maximum.at(self.sketches, (term % SKETCH, doc), self.values)

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        return self.sketches[terms % SKETCH].sum(axis=0)

    def scores(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        wanted = docs[:, None] * self.width + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], 0).sum(axis=1)

    def search(self, terms: np.ndarray, ids: np.ndarray, best: Best) -> None:
        """Score documents exactly by falling bound, until none of the rest can be among the best."""
        bounds = self.bounds(terms)
        left = np.flatnonzero(best.may_enter(bounds, ids))
        left = left[np.lexsort((ids[left], -bounds[left]))]
        while len(left):
            some, left = left[:STEP], left[STEP:]
            best.add(self.scores(some, terms), ids[some])
            left = left[best.may_enter(bounds[left], ids[left])]


def _answers(docs: DataFrame, queries: Queries, item_type: pa.DataType, schema: str, k: int) -> DataFrame:
    """The best documents of each task for each query."""
    sent = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in sent.value.items]
        for ids, texts in _blocks(batches):
            impacts = Impacts(texts, sent.value)
            for terms, found in zip(sent.value.terms, best):
                impacts.search(terms, ids, found)
        sizes = [len(b.ids) for b in best]
        place = np.repeat(np.arange(len(best)), sizes)
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array([sent.value.items[i] for i in place], item_type), pa.array(place), pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([b.scores for b in best]))],
            ["item_id", "query", "doc_id", "score"],
        )

    return docs.mapInArrow(search, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, most_terms: int = PASS_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each query's ``k`` best documents with a score above 0.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``queries`` has ``item_id`` and
    ``text``. Each task keeps its best ``k`` documents of every query, and only these are
    shuffled. Documents are read twice for each group of queries that share a pass.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    kind = queries.schema["item_id"].dataType
    schema = f"item_id {kind.simpleString()}, query long, doc_id long, score long"
    found = None
    for number, some in enumerate(query_passes(queries, most_terms=most_terms)):
        _statistics(texts, some)
        answers = _answers(texts, some, to_arrow_type(kind), schema, k).withColumn("pass", F.lit(number))
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    order = Window.partitionBy("pass", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
