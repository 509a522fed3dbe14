"""Reject documents whose statistics are outliers among those of their language and source.

Simple limits come first: too few words, or too many words in repeated phrases. The other
documents' statistics (length, word length, symbols, capitals, repeated lines and phrases)
make a vector. The minimum covariance determinant gives each language and source a centre
and covariance that outliers can't move: of all subsets with a fixed share of the
documents, take the one whose covariance has the smallest determinant. It is found by
concentration steps: measure distances, keep the closest share, estimate again. A document
goes if its Mahalanobis distance from that centre is over a limit.

All of it is column expressions and aggregates with partial sums. A language or source
that holds most documents is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import sized, stored, text_of
from shoplens.operators.joins import Measured, join_small

WORD_GAP = r"[\x20\x09-\x0D]+"
#: Each statistic's transformed value, and the least standard deviation it is given: most
#: sources have no symbols at all, and the first one would else be an outlier.
FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("ln(1 + 20 * n_symbols / n_words)", 0.15),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
}
SHARE = 0.75
STEPS = 4
#: Groups with fewer documents are judged as part of their language.
MIN_GROUP = 100
MAX_DISTANCE = 9.0
#: At most so many groups, each some 300 bytes, are sent to every task.
SENT_GROUPS = 100_000


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with a struct ``stats`` of counts.

    ``n_repeat_words`` counts the words inside three-word phrases that occur at least
    twice. Phrases are compared by hash; each hash is sorted together with its place, so
    that equal ones become neighbours.
    """
    text = text_of(text_col)
    words = docs.select(
        F.struct(*(c for c in docs.columns if c != text_col)).alias("row"), text.alias("text"), F.array_remove(F.split(text, WORD_GAP), "").alias("words")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    phrases = F.greatest(F.size("words") - 2, F.lit(0))
    counted = words.select(
        "row",
        "words",
        lines.alias("lines"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        phrases.alias("phrases"),
        # Places take as many low bits of a hash as the text needs.
        F.expr("shiftleft(1L, int(ceil(log2(size(words) + 2))))").alias("places"),
    )
    placed = F.transform(
        F.slice("words", 1, F.col("phrases")),
        lambda word, at: F.coalesce(
            F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)).bitwiseAND(-F.col("places")).bitwiseOR(at.cast("long")), F.lit(0).cast("long")
        ),
    )
    hashed = counted.withColumn("placed", F.sort_array(placed))

    def alike(one: Column, other: Column) -> Column:
        return F.coalesce(one.bitwiseXOR(other).bitwiseAND(-F.col("places")) == 0, F.lit(False))

    again = F.filter("placed", lambda x, at: alike(x, F.get("placed", at + 1)) | alike(x, F.get("placed", at - 1)))
    found = hashed.withColumn("again", F.transform(again, lambda x: x.bitwiseAND(F.col("places") - 1)))
    covered = F.concat("again", F.transform("again", lambda x: x + 1), F.transform("again", lambda x: x + 2))
    return found.select(
        "row.*",
        F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
            "n_capitals",
            F.size("lines").cast("long").alias("n_lines"),
        ).alias("stats"),
    )


def _distance(rows: DataFrame, groups: Measured, names: list[str]) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from the centre of their group.

    ``groups`` has means ``m_i`` and the lower triangle ``l_i_j`` of the covariance's
    Cholesky factor; forward substitution needs no inverse.
    """
    joined = join_small(rows, groups, ["group"], max_rows=SENT_GROUPS)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))), F.lit(0.0))
    return joined.withColumn("distance", total).select(*rows.columns, "distance")


def _factored(moments: DataFrame, names: list[str]) -> DataFrame:
    """Add the Cholesky factor of each group's covariance ``c_i_j``, its variances kept over their floors."""
    floors = [FEATURES[n][1] ** 2 for n in names]
    for i in range(len(names)):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0)) + (floors[i] if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(value, F.lit(floors[i] / 4))) if i == j else value / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    wanted = [f"m_{i}" for i in range(len(names))] + [f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)]
    return moments.select("group", *wanted)


def robust_distances(rows: DataFrame, names: list[str], share: float = SHARE, steps: int = STEPS) -> DataFrame:
    """``rows`` with the squared distance of the columns ``names`` from the centre of their ``group``."""
    quarters = [F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names]
    start = rows.groupBy("group").agg(*quarters)
    spread = [F.pow((F.col(n)[2] - F.col(n)[0]) / 1.349, 2) for n in names]
    moments = start.select(
        "group",
        *(F.col(n)[1].alias(f"m_{i}") for i, n in enumerate(names)),
        *((spread[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1)),
    )
    groups = sized(_factored(moments, names), "centres")
    for _ in range(steps):
        distant = _distance(rows, groups, names)
        # Counted, so that a large group's rows need not meet for the join.
        limits = sized(distant.groupBy("group").agg(F.percentile_approx("distance", share, 1000).alias("limit")), "limits")
        close = join_small(distant, limits, ["group"], max_rows=SENT_GROUPS).where("distance <= limit")
        moments = close.groupBy("group").agg(
            *(F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1)),
        )
        groups = sized(_factored(moments, names), "centres")
    return _distance(rows, groups, names)


def judged(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """One row for each row of ``docs``: a struct ``row`` of its columns but the text, ``stats``,
    ``base_failed``, ``distance`` (NULL if the limits failed) and ``kept``.

    NULL, empty and short texts fail the limits. NULL languages and sources are groups of
    their own. Repeated rows each count and get equal results.
    """
    stats = text_statistics(docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("row"), F.col(text_col).alias("text")))
    count = F.col("stats.n_words")
    failed = (count < min_words) | (100 * F.col("stats.n_repeat_words") > max_repeat_percent * count)
    lang, source = (F.coalesce(F.col(f"row.`{c}`").cast("string"), F.lit("\0")) for c in (lang_col, source_col))
    rows = stored(stats.select("row", "stats", failed.alias("base_failed"), lang.alias("lang"), source.alias("source")), "statistics")
    passed = rows.where("not base_failed")
    sizes = sized(passed.groupBy("lang", "source").agg((F.count("*") >= MIN_GROUP).alias("large")), "groups")
    group = F.when(F.col("large"), F.concat_ws("\1", "lang", "source")).otherwise(F.col("lang"))
    features = [F.expr(f).alias(n) for n, (f, _) in FEATURES.items()]
    vectors = join_small(passed, sizes, ["lang", "source"], max_rows=SENT_GROUPS).select("row", "stats", group.alias("group"), "stats.*").select("row", "stats", "group", *features)
    distant = robust_distances(stored(vectors, "vectors"), list(FEATURES))
    good = distant.select("row", "stats", F.lit(False).alias("base_failed"), F.sqrt("distance").alias("distance"))
    bad = rows.where("base_failed").select("row", "stats", "base_failed", F.lit(None).cast("double").alias("distance"))
    return good.unionByName(bad).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all their columns."""
    keys = {"id_key": F.xxhash64(docs[id_col]), "text_key": F.xxhash64(docs[text_col])}
    plain = docs.select(*(k.alias(n) for n, k in keys.items()), *(docs[c].alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    gone = sized(judged(plain).where("not kept").select("row.id_key", "row.text_key").distinct(), "rejected")
    return join_small(docs, gone, (keys["id_key"] == gone.frame["id_key"]) & (keys["text_key"] == gone.frame["text_key"]), "left_anti")
