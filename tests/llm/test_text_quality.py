"""Quality rules, the classifier, MinHash and page texts."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import quality_rules, reports
from shoplens.llm.main_text import extract, extract_main_text
from shoplens.llm.minhash import near_duplicate_classes, shingles, signature
from shoplens.llm.quality_classifier import train
from tests.llm.texts import frame, rows


def plain_statistics(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    phrases = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(phrases)
    inside = {i + k for i, p in enumerate(phrases) if count[p] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_statistics_and_limits(spark):
    data = rows(11)
    data += [data[4], (None, *data[5][1:])]
    found = quality_rules.judged(frame(spark, data)).select("row.doc_id", *(f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept").collect()
    expected = Counter()
    for doc_id, text, *_ in data:
        stats = plain_statistics(text)
        expected[doc_id, *stats, stats[0] < 50 or 100 * stats[4] > 50 * stats[0]] += 1
    assert Counter(tuple(r)[:-1] for r in found) == expected
    assert not any(r.kept for r in found if r.base_failed)
    assert all(r.kept is not None for r in found)
    assert quality_rules.judged(frame(spark, [])).count() == 0


def test_good_rows_keep_their_columns(spark):
    docs = frame(spark)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    good = quality_rules.judged(docs).where("kept").select("row.doc_id").collect()
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in good)


def test_outliers_do_not_move_the_centre(spark):
    random = np.random.default_rng(1)
    good = random.multivariate_normal([5, 1], [[1, 0.8], [0.8, 1]], 800)
    bad = random.multivariate_normal([5, 12], [[0.1, 0], [0, 0.1]], 200)
    data = [("g", float(a), float(b), i < 800) for i, (a, b) in enumerate(np.vstack([good, bad]))]
    found = quality_rules.robust_distances(spark.createDataFrame(data, "group string, length double, symbols double, good boolean"), ["length", "symbols"])
    limits = found.groupBy("good").agg(F.min("distance").alias("least"), F.percentile_approx("distance", 0.99).alias("most")).collect()
    limits = {r.good: r for r in limits}
    assert limits[True].most < 30 < 60 < limits[False].least


def test_classifier_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = reports.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    ones, zeros = ([r.score for r in found if r.quality == q] for q in (1, 0))
    assert np.mean([a > b for a in ones for b in zeros]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_classifier_without_rows_or_with_one_class(spark):
    docs = frame(spark)
    empty = train(docs.limit(0).withColumn("label", F.lit(1)))
    assert {r[0] for r in docs.select(empty.score(F.col("text"))).collect()} == {0.5}
    alike = train(docs.withColumn("label", F.lit(1)))
    assert docs.select(alike.score(F.col("text")).alias("s")).where("s is null or s < 0 or s > 1").count() == 0


def test_signatures_estimate_the_shared_shingles():
    texts = [r[1] or "" for r in rows(12)]
    for one, other in [(texts[3], texts[3] + " more"), (texts[5], texts[6]), (texts[8], texts[8][: len(texts[8]) * 2 // 3])]:
        a, b = (set(shingles(t).tolist()) for t in (one, other))
        same = np.mean(np.frombuffer(signature(one), np.uint8) == np.frombuffer(signature(other), np.uint8))
        assert abs(same - len(a & b) / max(len(a | b), 1)) < 0.2


def test_near_duplicate_classes(spark):
    base = [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(20)]
    data = [(i, t) for i, t in enumerate(base)] + [(100 + i, t + " end") for i, t in enumerate(base[:10])] + [(None, base[3]), (300, None), (301, " ")]
    found = near_duplicate_classes(spark.createDataFrame(data, "doc_id long, text string")).collect()
    expected = [(i, i % 100) for i in [*range(20), *range(100, 110)]] + [(None, 3), (300, 300), (301, 300)]
    assert Counter(map(tuple, found)) == Counter(expected)


PAGE = """<!DOCTYPE html><html><head><title>Left out</title><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, many, many.</div>
<div id="content"><article><h1>A  title</h1><p>First &amp; foremost, th<b>is</b> one,
 a line<br>break and more words, so that it is long enough.<p>Second paragraph, unclosed, with <a href="#">a link</a>.
<form><p>Your mail</p><input name="m"></form><table><tr><td>1<td>2</table></article>
<section class="comments"><p>Nice, good, great, wonderful article, thanks, thanks, thanks, thanks.</p></section></div>
<aside><p>Other, things, to, read</p></aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert extract(PAGE) == "A title First & foremost, this one, a line break and more words, so that it is long enough. Second paragraph, unclosed, with a link. 1 2"


@pytest.mark.parametrize("count", [20, 150])
def test_classes_within_a_common_template(spark, count):
    # Each text is just similar enough to one other, and just not to the rest.
    template = " ".join(f"t{i}" for i in range(167))
    texts = [f"{template} " + " ".join([*(f"pair{i // 2}x{j}" for j in range(3)), *(f"own{i}x{j}" for j in range(20))]) for i in range(count)]
    sets = [set(shingles(t).tolist()) for t in texts]
    expected = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    assert len(set(expected)) == count / 2
    found = near_duplicate_classes(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [*enumerate(expected)]


LONG = "".join(f"<p>{i} {'word, ' * 3}{'word ' * 55}</p>" for i in range(12))
ITEMS = "".join(f"<li>{i} {'item, ' * 5}</li>" for i in range(60))


@pytest.mark.parametrize(
    "html",
    [
        f"<article><h1>Title</h1><p>Intro</p><div class='entry-content'>{LONG}</div><p>End</p></article>",
        f"<main><h1>Title</h1><p>Intro</p><article><div>{LONG}</div></article><p>End</p></main>",
        f"<article><h1>Title</h1><p>Intro</p><ul>{ITEMS}</ul><p>End</p></article>",
        f"<div><h1>Title</h1><p>Intro</p><div><div>{LONG}</div></div><p>End</p></div>",
        f"<div><h1>Title</h1><div><p>Intro</p></div><div><ol>{ITEMS}</ol></div><p>End</p></div>",
        f"<div><h1>Title</h1><p>Intro</p><table>{ITEMS.replace('li>', 'td>').replace('<td>', '<tr><td>')}</table><p>End</p></div>",
    ],
)
def test_title_and_short_paragraphs_beside_long_parts_stay(html):
    menu = "<div><ul><li><a href='/a'>Menu, one</a></li><li><a href='/b'>Menu, two</a></li></ul></div>"
    whole = " ".join(re.sub("<[^>]*>", " ", html).split())
    assert extract(f"<body>{menu}{html}</body>") == whole


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "with-comments", "layout sidebar-right", "site comments-open"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_of_wrappers_do_not_empty_a_page(name, tag):
    comments = "".join(f"<li class='comment'><{tag}><p>Comment {i}, {'nice ' * 40}</p></{tag}></li>" for i in range(30))
    page = f"<div class='{name}'><{tag}><h1>Title</h1>{LONG}</{tag}><div class='sidebar'><p>Other things</p></div><ol class='comments'>{comments}</ol></div>"
    assert extract(page) == " ".join(re.sub("<[^>]*>", " ", f"Title {LONG}").split())


def test_articles_that_are_all_in_named_elements_stay():
    cards = "".join(f"<div class='side card'><article><p>{i} {'word, ' * 20}</p></article></div>" for i in range(4))
    assert [x for x in extract(cards).split() if x.isdigit()] == ["0", "1", "2", "3"]


@pytest.mark.parametrize("html, text", [("", ""), ("just text", "just text"), ("<nav>menu</nav>", ""), ("<p>one<p>two", "one two"), ("<div>" * 3000 + "deep", "deep"), ("<b", "")])
def test_odd_pages(html, text):
    assert extract(html) == text


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, PAGE, None)], "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "text"]
    assert sorted(len(r.text) for r in found.collect()) == [0, len(extract(PAGE))]
