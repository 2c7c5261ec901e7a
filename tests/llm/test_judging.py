"""Language model, toxicity, quality rules, page texts and URL rules."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from finpulse.llm import html_text, language_model, quality, toxicity, url_filter


def test_language_model_counts_and_gain(spark):
    rng = random.Random(4)
    follows = {w: rng.sample("abcdefghijklmnopqrst", 2) for w in "abcdefghijklmnopqrst"}

    def text():
        words = [rng.choice("abcdefghijklmnopqrst")]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words).upper()

    rows = [(i, text()) for i in range(150)] + [(None, None), (900, ""), (901, "unseen words"), (901, "unseen words")]
    found = language_model.scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total, types = sum(counts.values()), len(counts)
    want = Counter((i, held(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
                    round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in tokens(t)), 6)) for i, t in rows)
    assert Counter((*r[:5], round(r.base_score, 6)) for r in found) == want
    unseen = [r for r in found if r.held_out and r.n_tokens > 10]
    assert unseen and sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)
    assert language_model.scored(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("blocks", [1, 7])
@pytest.mark.parametrize("longest", [1, 2, 3])
def test_language_model_scores_match_plain_counts(spark, longest, blocks):
    rng = random.Random(longest)
    rows = [(i, " ".join(rng.choices("abcdefg", weights=[9, 5, 3, 2, 1, 1, 1], k=rng.randint(0, 30)))) for i in range(120)]
    part = lambda i: zlib.crc32(str(i).encode()) % 10

    def runs(text):  # each token with its contexts, shortest first; an end stands before the text
        words = ["</s>", *text.split(), "</s>"]
        return [[tuple(words[max(0, at - k) : at + 1]) if k else (words[at],) for k in range(longest)] for at in range(1, len(words))]

    def counted(texts):
        run, context = [Counter() for _ in range(longest)], [Counter() for _ in range(longest)]
        for found in (r for text in texts for r in runs(text)):
            for k, r in enumerate(found):
                run[k][r] += 1
                context[k][r[:-1]] += 1
        return run, context

    def shares(found, run, context):  # bucket, then shares after the longest context down to none
        bucket = 0
        for k in range(1, longest):
            if seen := context[k][found[k][:-1]]:
                bucket = language_model.BUCKETS * (k - 1) + int(math.log2(seen + 1))
        return bucket, [run[k][found[k]] / max(1, context[k][found[k][:-1]]) for k in reversed(range(longest))]

    left = counted(t for i, t in rows if part(i) > 1)
    step = lambda p: 2 ** (round(language_model.STEPS * math.log2(p)) / language_model.STEPS) if p else 0.0
    cells = Counter((b, *map(step, s)) for i, t in rows if part(i) == 1 for b, s in (shares(r, *left) for r in runs(t)))
    shape = [[*c[1:], 1 / (len(left[0][0]) + 1)] for c in cells]
    weights = language_model.tuned_weights(np.array([c[0] for c in cells]), np.array(shape), np.array([*cells.values()], float))
    full = counted(t for i, t in rows if part(i) > 0)
    score = lambda b, s: math.log10(sum(w * x for w, x in zip(weights[b] if b < len(weights) else [1 / (longest + 1)] * (longest + 1), [*s, 1 / (len(full[0][0]) + 1)])))
    want = {i: sum(score(*shares(r, *full)) for r in runs(t)) for i, t in rows}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", blocks)
    try:
        found = {r.doc_id: r.score for r in language_model.scored(spark.createDataFrame(rows, "doc_id long, text string"), longest).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == pytest.approx(want)


def test_language_model_sends_runs_together(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in range(i * 1_000, (i + 1) * 1_000))) for i in range(60)], "doc_id long, text string")
    held = sum(zlib.crc32(str(i).encode()) % 10 == 0 for i in range(60))
    for blocks in (1, 2, 30):
        counts = language_model.totals(language_model.dealt(docs, blocks), 2, language_model.range_bits(docs, blocks))
        found = counts.agg(F.count("*").alias("rows"), F.sum(F.size("training")).alias("runs"), F.sum("types").alias("types")).first()
        assert 120_000 < found.runs <= 120_060 + blocks and found.types == 60_001 - 1_000 * held
        assert found.rows < 3_000


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeioustrnl", k=5))
    rude = ["blurghead", "snorfling", "grotzig"]  # made-up insults
    rows = []
    for i in range(400):
        words, toxic = [word() for _ in range(40)], i % 4 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(rude) + rng.choice(["", "s", "er"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None, None), (1000, "", None)], "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 5] + [(None, 1), (3, None)], "doc_id long, toxic long")
    found = {r.doc_id: r.score for r in toxicity.scored(docs, toxicity.fit(docs, labels)).collect()}
    right = [(found[i] >= 0.5) == bool(t) for i, _, t in rows if i % 5 == 0]
    assert sum(right) > 0.95 * len(right) and all(0 <= s <= 1 for s in found.values()) and found[1000] < 0.5
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(s < 0.5 for s in found.values())
    assert {r.score for r in toxicity.scored(docs, toxicity.fit(docs, labels.where("toxic = 0"))).collect()} == {0.0}


def test_nearest_examples_match_all_cosines():
    rng = np.random.default_rng(6)
    counts = [dict(zip(rng.choice(30, 5, replace=False).tolist(), rng.integers(1, 4, 5).tolist())) for _ in range(700)]
    examples = toxicity.Examples.build(counts, np.zeros(700), list(range(700)), 30)
    full = np.zeros((700, 30))
    for i, c in enumerate(counts):
        for t, n in c.items():
            full[i, t] = (1 + np.log(n)) * examples.idf[t]
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    for i in range(50):
        who, near = examples.nearest(counts[i], 15)
        assert np.allclose(near, np.sort(full @ full[i])[::-1][:15])


WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", "a b c d e f a b c d e", "x y\n\nx y\n \n", "a " * 3000, "Home | About | Contact\nHome | About", "One full sentence of more than ten words stands in this line.\n" * 2]


def test_quality_counts(spark):
    rng = random.Random(7)
    texts = [*TEXTS, *(" ".join(rng.choices(["a", "b", "c.", "$\n", "\n"], k=rng.randint(0, 60))) for _ in range(100))]
    found = quality.judged(spark.createDataFrame([*enumerate(texts), (0, None)], "doc_id long, text string")).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        times = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if times[tuple(words[i : i + 5])] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed)
        assert not (failed and r.kept)


def test_quality_lines(spark):
    good = "This is a line of running text that goes on for a while. It has two sentences."
    text = f"Home | News | About | Contact\n{good}\nAll rights reserved."
    docs = spark.createDataFrame([(1, text), (2, "Menu » Shop » Cart » Pay and so on and on and on\n" + "a b"), (3, good)], "doc_id long, text string")
    assert {r.doc_id: r.clean_text for r in quality.cleaned(docs).collect()} == {1: good, 2: "", 3: good}
    assert {r.doc_id for r in quality.judged(docs).collect() if r.kept} == {1, 3}


def test_quality_counts_notices_as_lost(spark):
    text = "Two short words.\nThis work is licensed under the GNU General Public License, version 3."
    found = quality.judged(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert not found.base_failed and not found.kept and found.lost_share == pytest.approx(59 / 73)


def test_quality_keeps_long_lines_that_mention_a_notice(spark):
    article = ("The old mill by the river is powered by water again. Volunteers spent three summers on the wheel, "
               "and the baker in the village now buys all of its flour. Visitors can see it at work on Sundays.")
    notices = "We use cookies to show you pages that suit you, and if you stay on this site we take it that you accept cookies."
    docs = spark.createDataFrame([(1, article), (2, notices)], "doc_id long, text string")
    assert {r.doc_id: (r.kept, r.lost_share) for r in quality.judged(docs).collect()} == {1: (True, 0.0), 2: (False, 1.0)}
    assert {r.doc_id: r.clean_text for r in quality.cleaned(docs).collect()} == {1: article, 2: ""}


def test_page_text_without_template(spark):
    page = lambda i: f"<div id=top>Site name</div><div class=c><p>Text {i}<p>more &amp;\n more<br>{i}</div><div class=comments>me too</div><div class=low>All rights</div>"
    rows = [(i, f"http://a.x/{i}", page(i)) for i in range(40)] + [(98, None, None), (99, "", "<nav>x</nav><p>a<p>b<script>'</p>'</script>")]
    found = {r.page_id: r.text for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text {i}\n\nmore & more {i}" for i in range(40)}, 98: "", 99: "a\n\nb"}


def test_page_text_of_a_rare_kind_of_page(spark):
    usual = lambda i: f"<div>Site name</div><div class=c><p>Text {i}</div>"
    rare = lambda i: f"<div>Site name</div><section>Ask our desk</section><div class=c><p>Answer {i}</div><div>Open all week</div>"
    rows = [(i, f"http://a.x/{i}", usual(i) if i % 10 else rare(i)) for i in range(200)]
    found = {r.page_id: r.text for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text {i}" if i % 10 else f"Answer {i}" for i in range(200)}


def test_quality_keeps_other_scripts_and_wrapped_lines(spark):
    good = [
        "पुरानी चक्की फिर से पानी से चलती है।\nगाँव के लोग उसे रविवार को देख सकते हैं।",
        "پرانی چکی پھر سے پانی سے چلتی ہے۔\nگاؤں کے لوگ اسے اتوار کو دیکھ سکتے ہیں۔",
        "The old mill by the river is driven by water\nagain, after volunteers from the village spent\nthree summers on the wheel and on the roof, and\nthe baker buys its flour.",
        "村里的旧磨坊又用水力转动了。志愿者们花了三个夏天修理水轮和屋顶\n" + "面包师 " * 12,
    ]
    bad = ["Home News About Contact Imprint Careers Press Shop\nBasket Account Orders Help", "Start | Neues | Kontakt und vieles mehr an dieser Stelle für alle"]
    docs = spark.createDataFrame([*enumerate([*good, *bad])], "doc_id long, text string")
    found = {r.doc_id: r.lost_share for r in quality.judged(docs).collect()}
    assert [found[i] for i in range(6)] == [0, 0, 0, 0, 1, 1]
    assert {r.doc_id for r in quality.judged(docs.where("doc_id in (0, 1, 2, 4, 5)")).collect() if r.kept} == {0, 1, 2}
    assert quality.judged(docs.limit(0)).count() == 0


def page_texts_of(spark, pages):
    rows = [(i, f"http://a.x/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_constant_text_beside_varying_text(spark):
    page = lambda i: (f"<div>Site name</div><div>{'<p>Text %d' % i * (1 + i % 4)}<p>Write to us</div>"
                      f"<table><tr><td>Start<td>Story {i}</table>" + ("<div><![foo]></div>" if i == 7 else ""))
    assert page_texts_of(spark, map(page, range(40))) == ["\n\n".join([f"Text {i}"] * (1 + i % 4) + [f"Story {i}"]) for i in range(40)]


def test_constant_text_in_marked_articles(spark):
    page = lambda i: f"<article><p>Text {i}<p>Read on in our app</article>"
    assert page_texts_of(spark, map(page, range(20))) == [f"Text {i}" for i in range(20)]
    assert page_texts_of(spark, map(page, range(5))) == [f"Text {i}\n\nRead on in our app" for i in range(5)]
    assert page_texts_of(spark, [page(1)] * 20) == ["Text 1\n\nRead on in our app"] * 20
    assert page_texts_of(spark, []) == []


def test_deep_and_wide_pages(spark):
    deep = "".join(f"<div>{i}" for i in range(3000))
    wide = lambda k: "".join(f"<p>{k} {i}</p><ul><li>{i}</ul>" if i % (k + 2) else f"<pre>{k} {i}</pre>" for i in range(1500))
    found = page_texts_of(spark, [deep, *map(wide, range(3)), "<p>x"])
    assert found[0] == "\n\n".join(map(str, range(3000))) and found[4] == "x"
    assert all(text.startswith(f"{k} 0\n\n{k} 1\n\n") for k, text in enumerate(found[1:4]))


def test_tree_matching_finds_most_nodes():
    rng = random.Random(8)

    def tree(depth=0):
        out = [(depth, rng.randint(1, 2))]
        for _ in range(rng.randint(0, 3) if depth < 3 else 0):
            out += tree(depth + 1)
        return out

    def most(a, b):  # plain recursion over all alignments
        if a.label != b.label:
            return 0
        def rest(x, y):
            return max(rest(x[1:], y), rest(x, y[1:]), rest(x[1:], y[1:]) + most(x[0], y[0])) if x and y else 0
        return 1 + rest(a.inner, b.inner)

    matcher = html_text.Matcher()
    for _ in range(200):
        a, b = (html_text.Tree.build(*zip(*tree()), []) for _ in range(2))
        assert matcher.score(a, b) == most(a, b)


@pytest.mark.parametrize("html, text", [
    ("<header>H</header><article><header><h1>T</h1></header><p>One <b>bold</b><p>Two<aside>x</aside><form>y</form></article><footer>f", "T\n\nOne bold\n\nTwo"),
    ("<main><ul><li>a<li>b</ul><div class='ad-box'>buy</div></main><p>outside", "a\n\nb"),
    ("<p>&lt;tag&gt; &copy; é", "<tag> © é"),
    ("plain", "plain"),
    ("<p>a<![foo]>b</p><![ endif]><p>c", "ab\n\nc"),
    ("<p>a</p><![foo", "a"),
])
def test_page_structure(html, text):
    assert html_text.main_text(html) == text


def test_url_rules_and_templates(spark):
    urls = [None, "no", "http://A.Net", "http://A.Net/", "x://h?q://z/", "http://example.com/de/1?x#y", "http://wexample.com/de/1", "://org/fr/#", "http://b.example.net/en/"]
    rows = [*enumerate(urls), *((i, f"http://m.com/bad/{i}") for i in range(100, 140)), *((i, f"http://m.com/good/{i}") for i in range(200, 240))]
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("block", "m.com/bad/10"), ("allow", "m.com/good/20")]
    found = {r.page_id: r for r in url_filter.judged(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    want = [("", "", None), ("", "", None), ("a.net", "", None), ("a.net", "/", "net/"), ("h", "", None), ("example.com", "/de/1", "example.com/de/"),
            ("wexample.com", "/de/1", None), ("org", "/fr/", "org/fr/"), ("b.example.net", "/en/", "example.net/en/")]
    assert [tuple(found[i])[1:4] for i in range(9)] == want
    assert [found[i].verdict for i in range(9)] == ["allow", "allow", "allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert {found[i].verdict for i in range(100, 140)} == {"block"} and {found[i].verdict for i in range(200, 240)} == {"allow"}
    assert url_filter.judged(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_url_templates_from_labelled_urls(spark):
    pages = spark.createDataFrame([(i, f"http://m.com/{'bad' if i % 2 else 'good'}/{i}") for i in range(40)], "page_id long, url string")
    labels = spark.createDataFrame([(f"http://m.com/{'bad' if i % 2 else 'good'}/{i}", "block" if i % 2 else "allow") for i in range(100, 140)], "url string, verdict string")
    found = {r.page_id: r.verdict for r in url_filter.judged(pages, (), labels).collect()}
    assert found == {i: "block" if i % 2 else "allow" for i in range(40)}


def test_url_branches_merge_unless_labels_differ(spark):
    names = {"x": (3, "block"), "y": (4, "block"), "z": (20, "block"), "fine": (20, "allow"), "new": (0, "")}
    pages = spark.createDataFrame([(i, f"http://m.com/{name}/{i}") for name in names for i in range(20)], "page_id long, url string")
    labels = [(f"http://m.com/{name}/{i}", verdict) for name, (n, verdict) in names.items() for i in range(100, 100 + n)]
    found = url_filter.judged(pages.withColumn("page_id", F.col("url")), (), spark.createDataFrame(labels, "url string, verdict string")).collect()
    by_name = {name: {(r.template, r.verdict) for r in found if f"/{name}/" in r.path} for name in names}
    assert all(len(x) == 1 for x in by_name.values())
    assert by_name["x"] == by_name["y"] == by_name["z"] != by_name["fine"]
    assert {name for name, x in by_name.items() if next(iter(x))[1] == "block"} == {"x", "y", "z"}


def test_url_templates_read_all_segments(spark):
    url = lambda i: f"http://m.com/a/b/c/d/{'bad' if i % 2 else 'good'}/{i}"
    pages = spark.createDataFrame([*((i, url(i)) for i in range(40)), (99, "http://n.com" + "/s" * 5000)], "page_id long, url string")
    labels = spark.createDataFrame([(url(i), "block" if i % 2 else "allow") for i in range(100, 140)], "url string, verdict string")
    found = {r.page_id: r.verdict for r in url_filter.judged(pages, (), labels).collect()}
    assert found == {**{i: "block" if i % 2 else "allow" for i in range(40)}, 99: "allow"}
