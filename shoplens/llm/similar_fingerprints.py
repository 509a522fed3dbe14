"""Near-duplicate documents by SimHash, found through the Golay code.

A fingerprint has 64 bits, each the majority of that bit among the hashes of the text's
word shingles. Texts link if their fingerprints differ in at most two bits.

To find links without comparing all pairs, a fingerprint is cut into three segments. Two
bits can't touch all three: some segment is equal, and the one after it (in a circle)
differs in one bit at most. The perfect Golay code maps each 23-bit word to the one
codeword within three bits, so that a word and its neighbours fall on few codewords. One
side of the join has the codeword nearest to the second segment, the other all those that
a flipped bit can lead to, up to six. With the equal segment, that makes a key of 33 bits.

Equal fingerprints count once. A key that more than ``BUCKET`` fingerprints share (large
groups of near copies) isn't joined, for it would compare all pairs. Its fingerprints are
listed under each value one bit away instead: two of them differ in two bits or fewer
exactly if they meet at such a value, where at most 65 can meet.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.tables import sized, stored, text_of
from shoplens.operators.joins import join_small

MAX_BITS = 2
BUCKET = 64
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code of 23 bits.
GENERATOR = 0b101011100011
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str, words: int) -> int:
    """The unsigned fingerprint of a text: 0 if it has no words, its whole word sequence
    as one shingle if it has fewer than ``words``."""
    import xxhash

    found = text.encode().lower().split()
    if not found:
        return 0
    data = b" ".join(found)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    size = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], 42) for a, b in zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(1)
def nearest_codewords() -> np.ndarray:
    """For each 23-bit word the number of the codeword within three bits."""
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ (GENERATOR << shift)])
    one = 1 << np.arange(23)
    two = np.array([a ^ b for i, a in enumerate(one) for b in one[:i]])
    three = np.unique((two[:, None] ^ one[None, :])[(two[:, None] & one[None, :]) == 0])
    table = np.empty(1 << 23, np.int16)
    for errors in np.concatenate([[0], one, two, three]):
        table[codewords ^ errors] = np.arange(4096)
    return table


def link_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints: row numbers, keys, and whether it is the row's own codeword.

    Of two fingerprints that differ in two bits or fewer, each has a key that is an own
    key of the other.
    """
    table, prints = nearest_codewords(), prints.astype(np.uint64)
    segments = [((prints >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    rows, keys, own = [], [], []
    for i, equal in enumerate(segments):
        close, size = segments[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]
        codes = np.stack([table[close], *(table[close ^ (1 << bit)] for bit in range(size))], axis=1).astype(np.int64)
        nearest = codes[:, :1]
        ordered = np.sort(codes, axis=1)
        fresh = np.c_[np.ones(len(codes), bool), np.diff(ordered, axis=1) != 0]
        row, column = np.nonzero(fresh)
        rows.append(row)
        keys.append((np.int64(i) << 34) | (equal[row] << 12) | ordered[row, column])
        own.append(ordered[row, column] == nearest[row, 0])
    return tuple(map(np.concatenate, (rows, keys, own)))


def _keyed(batches):
    for batch in batches:
        prints = batch["print"].to_numpy().view(np.uint64)
        rows, keys, own = link_keys(prints)
        yield pd.DataFrame({"print": prints.view(np.int64)[rows], "key": keys, "own": own})


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """``a, b``: links that join all fingerprints (column ``print``, long, distinct) which
    chains of at most two differing bits connect. Pairs in large groups link through a
    common neighbour."""
    keys = stored(prints.select("print").mapInPandas(_keyed, "print long, key long, own boolean"), "keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("n"), F.count_if("own").alias("own"))
    met = keys.join(sizes.where("n > 1 and own > 0").select("key", (F.col("n") > BUCKET).alias("large")), "key")
    met = stored(met, "met")
    some = met.where("not large")
    pairs = (
        some.select("key", F.col("print").alias("a"))
        .join(some.where("own").select("key", F.col("print").alias("b")), "key")
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
        .select("a", "b")
    )
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(64)))
    crowded = met.where("large").select("print").distinct()
    beside = crowded.select("print", F.explode(F.transform(flips, lambda bit: F.col("print").bitwiseXOR(bit))).alias("value"))
    meeting = beside.groupBy("value").agg(F.collect_set("print").alias("all")).where(F.size("all") > 1)
    stars = meeting.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b")
    return pairs.unionByName(stars)


def near_duplicate_groups(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id among the documents it is linked with, itself included.

    Shingles have ``words`` words, with A-Z in lower case. NULL, empty and blank texts have
    the fingerprint zero and link like others. Rows without an id take part in links; where
    no row of a group has an id, ``component_id`` is NULL.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    prints = stored(docs.select(F.col(id_col).alias("id"), simhash(text_of(text_col)).alias("print")), "prints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = components(fingerprint_links(distinct)).withColumnRenamed("node", "print")
    rooted = join_small(distinct, sized(roots, "roots"), ["print"], "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without documents that are near duplicates of one with a smaller id.

    Rows with the same id are one document and stay or go together. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, words, id_col, text_col)
    gone = sized(groups.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct(), "copies")
    return join_small(docs, gone, [id_col], "left_anti")
