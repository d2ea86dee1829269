"""Neighbour search, page texts, dialogues and version sketches. All rows are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from kauri.llm.neighbours import nearest
from kauri.llm.pages import extract_text
from kauri.llm.versions import differences, fingerprint, likeness, paragraph_digests


def test_recall_and_exact_scores(spark):
    vectors = np.random.default_rng(7).normal(size=(1200, 16))
    vectors[300:500] = vectors[300]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (None, [1.0] * 16)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    exact = vectors.astype(np.float32).astype(float)
    found = wanted = 0
    for query in range(0, 1200, 20):
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(1200), -scores)) if i != query][:20]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        found, wanted = found + len(set(best) & {r.vec_id for r in mine}), wanted + 20
    assert found / wanted >= 0.9
    assert {r.query_id for r in got} == set(range(0, 1200, 20))
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_style_tree_finds_unnamed_noise(spark):
    page = "<html><body><div class='lead'>Buy our {} now</div><div class='copy'><p>Story {} &amp; more<br>of it<p>Second {}</div></body></html>"
    rows = [(i, f"http://site.example/{i}", page.format(("hat", "cup")[i % 2], i, i * i)) for i in range(60)]
    rows += [(100, None, None), (101, "http://[bad", "plain &lt;text&gt;"), (102, "http://one.example", "<nav>Menu</nav><article>Only <b>this</b></article><div id=comments>No</div><script>var a='<p>'</script>")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "Story 7 & more of it\n\nSecond 49"
    assert (got[100], got[101], got[102]) == ("", "plain <text>", "Only this")


def test_copied_pages_keep_their_article(spark):
    page = "<html><body><div class='lead'>Buy our hat now</div><h1>Title {}</h1><p>Story {}</p></body></html>"
    rows = [(i, f"http://copies.example/{i}", page.format(i % 10, i % 10)) for i in range(50)]
    rows += [(100 + i, f"http://alone.example/{i}", "<html><p>One story</p></html>") for i in range(8)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i % 10}\n\nStory {i % 10}" for i in range(50)} | {100 + i: "One story" for i in range(8)}


def test_rare_notices_of_large_hosts_are_cut(spark):
    page = "<html><body><p>Story {}</p>{}</body></html>"
    notice = "<div class='lead'>Closed on Monday</div>"
    rows = [(i, f"http://large.example/{i}", page.format(i, notice if i < 60 else "")) for i in range(7000)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}" for i in range(7000)}


def test_small_tables_give_every_neighbour(spark):
    rng = np.random.default_rng(3)
    for n in (1, 2, 15, 25, 60):
        rows = [(i, rng.normal(size=8).tolist(), "x", 1, 2) for i in range(n)]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string, rank int, score int")
        got = Counter(r.query_id for r in nearest(frame).collect())
        assert got == ({i: min(20, n - 1) for i in range(0, n, 20)} if n > 1 else {})


def test_names_of_layouts_do_not_hide_the_article(spark):
    kept = ["content with-sidebar", "no-sidebar", "post share-enabled", "main-content has-comments", "article", "widgetless story"]
    cut = ["sidebar", "site-nav", "post-comments", "ad-slot active", "cookie notice is-open", "shareButtons"]
    rows = [(i, None, f"<div class='{name}'><p>Story</p></div><p>End <span class='ad'>Buy <b>now</b></span>of <a class=share href=x>Share</a>it</p>") for i, name in enumerate(kept + cut)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Story\n\nEnd of it" if i < len(kept) else "End of it" for i in range(len(rows))}


def test_sketches_recover_the_changed_paragraphs(spark):
    texts = [("a\nb\nc", "a\nc\nd\nd"), ("", None), ("same", "same"), ("x\n" * 40, "x\n" * 3), ("\n".join(map(str, range(900))), "\n".join(map(str, range(450, 1400))))]
    rows = [(i, a, b) for i, (a, b) in enumerate(texts)]
    pairs = spark.createDataFrame(rows, "pair long, a string, b string").select("pair", paragraph_digests(F.col("a")).alias("before"), paragraph_digests(F.col("b")).alias("after"))
    got = {r.pair: r.likeness for r in likeness(pairs).collect()}
    for i, (a, b) in enumerate(texts):
        x, y = (Counter(part for part in (t or "").split("\n") if part) for t in (a, b))
        total, changed = sum((x + y).values()), sum(((x - y) + (y - x)).values())
        assert abs(got[i] - (1 - changed / total if total else 1)) < 1e-12
    assert {r.copies for r in differences(pairs.filter("pair = 3")).collect()} <= {37}
    prints = [r[0] for r in pairs.orderBy("pair").select(fingerprint(F.col("before"))).collect()]
    assert len(set(prints)) == len(prints)


def test_unbroken_texts_share_what_an_edit_leaves(spark):
    # made up: numbered words, characters without spaces, and one character over and over
    words, others = (" ".join(f"{name}{i * i}" for i in range(400)) for name in ("word", "other"))
    signs, more = ("".join(chr(0x4E00 + i * i * step % 5000) for i in range(2000)) for step in (7, 11))
    texts = [(words, words[: len(words) // 2] + others[: len(words) // 2]), (words, "New " + words), (signs, signs[:1000] + more[:1000]), (signs, "新" + signs), ("x" * 5000, "x" * 4000)]
    pairs = spark.createDataFrame([(i, *pair) for i, pair in enumerate(texts)], "pair long, a string, b string")
    got = {r.pair: r.likeness for r in likeness(pairs.select("pair", paragraph_digests(F.col("a")).alias("before"), paragraph_digests(F.col("b")).alias("after"))).collect()}
    assert 0.4 < got[0] < 0.6 and 0.4 < got[2] < 0.6
    assert min(got[1], got[3], got[4]) > 0.85
