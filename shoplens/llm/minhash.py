"""MinHash fingerprints of texts, and groups of near duplicates found by them.

A text's shingles of five words are hashed; each of ``PERMUTATIONS`` universal hash
functions orders them anew, and the least value's last byte is kept. Two texts agree in
about as many bytes as their sets of shingles have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from shoplens.llm.components import components
from shoplens.llm.rolling import Stretches
from shoplens.llm.tables import stored, text_of

PERMUTATIONS = 128
WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 bytes: of pairs with a similarity of 0.8, all but one in 20,000 share a band.
BANDS, BAND_BYTES = 25, 5
#: In bands with more texts, only those that share a rare shingle are compared.
SMALL_BAND = 32
CHUNK = 2048
_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 1 << 64, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
SHIFTS = _random.integers(0, 1 << 64, PERMUTATIONS, dtype=np.uint64)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Hashes of a text's word shingles, A-Z in lower case; fewer words make one shingle."""
    data = b" ".join(text.encode().lower().split())
    if not data:
        return np.empty(0, np.uint64)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
    size = min(words, len(starts))
    return Stretches(data).between(starts[: len(starts) - size + 1], ends[size - 1 :])


def signature(text: str) -> bytes:
    """One byte for each permutation; all zero for a text without words."""
    found = shingles(text)
    if not len(found):
        return bytes(PERMUTATIONS)
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    for at in range(0, len(found), CHUNK):
        values = found[at : at + CHUNK, None] * FACTORS
        values += SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    return (least >> np.uint64(40)).astype(np.uint8).tobytes()


@F.pandas_udf(BinaryType())
def minhash(texts: pd.Series) -> pd.Series:
    """The signature of each text; NULL counts as empty."""
    return texts.map(lambda t: signature(t or ""))


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """The estimated share of shingles that two signatures' texts have in common, 0 to 1."""
    if not len(one):
        return pd.Series(dtype=float)
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, PERMUTATIONS) for x in (one, other))
    # Bytes of different shingles agree once in 256 times.
    return pd.Series(np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1))


@F.pandas_udf(DoubleType())
def _jaccard(one: pd.Series, other: pd.Series) -> pd.Series:
    pairs = ((set(shingles(a).tolist()), set(shingles(b).tolist())) for a, b in zip(one, other))
    return pd.Series([len(a & b) / len(a | b) if a or b else 1.0 for a, b in pairs], dtype=float)


@F.pandas_udf(ArrayType(LongType()))
def _shingle_set(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: np.unique(shingles(t)).view(np.int64))


def _close(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of keys whose texts have at least this Jaccard similarity."""
    one, other = (texts.select(F.col("key").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").where(_jaccard("text_a", "text_b") >= similarity).select("a", "b")


def _pairs_by_rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: all pairs of texts (``key, root, text``) with different roots that can be similar enough.

    Each text's shingles are ordered by how many texts hold them, the rarest first. After
    the first one that two texts share, enough must be left in both for the overlap that
    the similarity asks. So the shorter text shares one of its first ninth (at 0.8), which
    a template common to many texts doesn't reach unless they are similar enough.
    """
    sets = stored(texts.select("key", "root", _shingle_set("text").alias("shingles")), "shingles")
    single = sets.select("key", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    holders = single.groupBy("shingle").agg(F.count("*").alias("holders"), (F.min("root") != F.max("root")).alias("mixed")).where("holders > 1")
    ordered = single.join(holders, "shingle").groupBy("key", "root", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle", "mixed"))).alias("shared"))
    # Shingles that no other text holds come before the shared ones.
    placed = ordered.select("key", "root", "n", F.size("shared").alias("n_shared"), F.posexplode("shared").alias("at", "s")).where("s.mixed")
    rest = placed.select("key", "root", "n", "s.shingle", (F.col("n_shared") - F.col("at")).alias("rest"))
    # A little less than asked, for rounding.
    least = similarity - 1e-9
    rest = stored(rest.where(F.col("rest") >= least * F.col("n")), "rare-shingles")
    short = rest.where(F.col("rest") >= 2 * least / (1 + least) * F.col("n")).select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("key", "root", "n", "rest")))
    fits = F.least("rest", "rest_a") >= least / (1 + least) * (F.col("n") + F.col("n_a"))
    met = short.join(rest, "shingle").where((F.col("root") != F.col("root_a")) & (F.col("n_a") <= F.col("n")) & fits)
    return met.select(F.least("key", "key_a").alias("a"), F.greatest("key", "key_a").alias("b"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``class_id``, the smallest id among documents linked to it.

    Equal texts count once. Texts that share one of the 25 bands are linked if the exact
    Jaccard similarity of their shingles is high enough. Each is compared with the band's
    smallest text hash first, which joins most copies in linear time; then all pairs of a
    band that aren't joined yet are. Rows without an id take part in links.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_of(text_col)).alias("key"), text_of(text_col).alias("text"))
    distinct = texts.groupBy("key").agg(F.min("id").alias("first_id"), F.first("text").alias("text"))
    known = stored(distinct.withColumn("signature", minhash("text")), "signatures")
    band: list[Column] = [F.struct(F.lit(i).alias("band"), F.substring("signature", i * BAND_BYTES + 1, BAND_BYTES).alias("part")) for i in range(BANDS)]
    banded = known.select("key", F.explode(F.array(*band)).alias("band"))
    hubs = banded.groupBy("band").agg(F.min("key").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = stored(_close(banded.join(hubs, "band").where("key <> b").select(F.col("key").alias("a"), "b").distinct(), known, similarity), "hub-links")

    def with_root(keys: DataFrame, links: DataFrame) -> DataFrame:
        return keys.join(components(links).withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))

    joined = with_root(banded, links)
    open_bands = joined.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    members = stored(joined.join(open_bands.select("band", (F.col("n") > SMALL_BAND).alias("large")), "band"), "open-bands")
    small = members.where("not large").select("band", "key", "root")
    pairs = small.select("band", F.col("key").alias("a"), F.col("root").alias("root_a")).join(small.withColumnRenamed("key", "b"), "band").where("a < b and root <> root_a").select("a", "b")
    crowded = members.where("large").select("key", "root").distinct().join(known.select("key", "text"), "key")
    pairs = pairs.unionByName(_pairs_by_rare_shingles(crowded, similarity)).distinct()
    rooted = with_root(known.select("key", "first_id"), links.unionByName(_close(pairs, known, similarity)))
    classes = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("class_id")), "root")
    return texts.select("id", "key").join(classes.select("key", "class_id"), "key").select(F.col("id").alias(id_col), "class_id")
