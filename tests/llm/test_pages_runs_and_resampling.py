"""Main text of pages, periodic runs and importance resampling, over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm.importance import resample
from orderlens.llm.main_text import main_text, page_blocks
from orderlens.llm.periodic_runs import periodic_runs

ODD = [None, "", " \n ", "one", "été É\n\nÉtÉ a1 A1", "no\n" * 40, "\n" * 5, "x-y_z\x7f{a}\n\tq"]


def text_of(html):
    return "\n".join(text for text, _ in page_blocks(html))


def test_blocks_of_an_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a>Menu</a></nav>
        <div class="cookie-notice">We use cookies</div><!-- <p>no</p> --><article><h1>One &amp; two</h1><p><b>A  <i>b</i>c<br>d
        <p>li<wbr>ne &lt;3 <script>var t = "</p>";</script><ul><li>x<li>y</ul><form><p>Sign up</form>
        <div id="comments"><article class="comment"><p>First!</article></div></article><p>Teaser</p><footer>&copy; us</footer>"""
    assert text_of(page).split("\n") == ["One & two", "A bc d", "line <3", "x", "y"]
    assert text_of(page.replace("article", "section")).split("\n")[-1] == "Teaser"
    assert text_of(None) == text_of("") == text_of("<p>") == text_of("</p></div>") == ""
    assert text_of("no markup at all") == "no markup at all" and text_of("a<td>b</td>c</b>") == "a\nb\nc"
    assert text_of("<div>" * 3000 + "deep") == "deep"


def test_recurring_subtrees_are_deleted(spark):
    rng = random.Random(4)

    def prose():
        return " ".join(rng.choices(["sun", "moon", "tree", "lake", "road"], k=30))

    texts = [prose() for _ in range(12)]
    box = "<div class='x1'><p>Read this too</p></div>"
    plain = [(i, f"http://A.example:80/{i}", f"<div><p>Start</p></div><p>{t}</p>{box}") for i, t in enumerate(texts)]
    marked = [(100 + i, f"https://b.example/{i}", f"<article><p>{t}</p>{box}<p>The end.</p></article>") for i, t in enumerate(texts)]
    copies = [(200 + i, f"http://c.example/{i}", f"<p>{texts[0]}</p><p>Part two</p>") for i in range(12)]
    few = [(300 + i, f"http://d.example/{i}", f"<p>{t}</p>{box}") for i, t in enumerate(texts[:4])]
    odd = [(400, None, None), (None, "no url", "<p>Text</p>"), (401, "http://a.example/", "")]
    pages = spark.createDataFrame([(*r, "own", 1) for r in plain + marked + copies + few + odd],
                                  "page_id long, url string, html string, host string, row int")
    got = {r.page_id: r for r in main_text(pages, least_pages=5).collect()}
    assert len(got) == pages.count() and got[3].url == "http://A.example:80/3"
    assert [got[i].text for i in range(12)] == texts
    assert [got[100 + i].text for i in range(12)] == [f"{t}\nThe end." for t in texts]
    assert all(got[200 + i].text == f"{texts[0]}\nPart two" for i in range(12))
    assert all(got[300 + i].text == f"{texts[i]}\nRead this too" for i in range(4))
    assert (got[400].text, got[401].text, got[None].text) == ("", "", "Text")
    assert main_text(pages.limit(0)).count() == 0


def runs_of(words, least):
    """All maximal runs as (start, length, smallest period), by trying every period at every place."""
    found = {}
    for period in range(len(words) // 2, 0, -1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found[at, end + period] = period
            at = end + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


@pytest.mark.parametrize("least", [2, 12])
def test_periodic_runs(spark, least):
    rng = random.Random(8)
    texts = [*ODD, "a " * 50, "a b " * 30 + "a", "x " + "a b a b c " * 9]
    for _ in range(150):
        stretch = rng.choices("abc", k=rng.randint(1, 9))
        texts.append(" ".join([*rng.choices("ab", k=rng.randint(0, 20)), *stretch * rng.randint(1, 6), *rng.choices("ab", k=5)]))
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs(rows, min_length=least).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = runs_of(words, least)
        assert [tuple(r) for r in got[i].runs] == want, text
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i].n_words == len(words)
    assert periodic_runs(rows.limit(0)).count() == 0


def features(text, most):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("most", [1, 3])
def test_resampling(spark, most):
    rng = random.Random(5)
    lines = [" ".join(rng.choices(["Sun", "moon", "tree", "LAKE", "7"], k=6)) for _ in range(12)]
    texts = [*ODD, *("\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(120))]
    target = [None, "sun tree", "lake\nsun"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[20], 0)], "doc_id long, text string, weight int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resample(docs.repartition(5), goal, share=0.25, min_words=12, max_words=most, buckets=50, seed=9).collect()

    def counts(all_texts):
        return Counter(zlib.crc32(f.encode()) % 50 for t in all_texts for f in features(t, most)[1])

    s, t = counts([*texts, texts[20]]), counts(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = []
    for i, text in [*enumerate(texts), (None, texts[20])]:
        words, found = features(text, most)
        weight = sum(gain[zlib.crc32(f.encode()) % 50] for f in found)
        h = int(hashlib.sha256(f"9:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([i, len(found), weight, score, None, len(words)])
    able = sorted((r for r in want if r[5] >= 12), key=lambda r: (-r[3], r[0] is None, r[0]))
    for k, row in enumerate(able[:len(able) // 4], 1):
        row[4] = k
    assert sorted(map(tuple, rows), key=str) == sorted((tuple(r[:5]) for r in want), key=str)
    none = resample(docs.limit(0), goal.filter(F.lit(False)), share=0.5)
    assert none.count() == 0
