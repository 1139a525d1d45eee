"""Mixing, similarity join, neighbours, archives and page texts against brute force and round trips."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from mawsim.llm import html_wrappers, jaccard_join, mixing, neighbours, warc
from mawsim.llm.components import connected_components


def test_mix_meets_capped_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", "d", None]), " ".join(["w"] * rng.randint(0, 30))) for i in range(3000)]
    rows += [(None, "a", None), (5000, "zero", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    mixed = mixing.mix_sources(docs)
    out = mixed.collect()
    assert len(out) == len(rows)
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    names = sorted((s for s in sizes if s), key=str) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    level = {s: 0.0 for s in names}
    total, free = 1.5 * sum(sizes.values()), set(names)
    while True:
        rest = total - sum(2 * sizes[s] for s in names if s not in free)
        level = {s: rest * weight[s] / sum(weight[f] for f in free) if s in free else 2.0 * sizes[s] for s in names}
        over = {s for s in free if level[s] > 2 * sizes[s]}
        if not over:
            break
        free -= over
    for s in names:
        assert target[s] == pytest.approx(level[s])
        assert abs(taken[s] - target[s]) <= 31
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def brute_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(500)]
    passage, texts = rng.choices(words, k=40), {}
    for group in range(12):
        base = rng.choices(words, k=rng.choice([3, 8, 60, 150])) + passage * (group % 2)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts)] = " ".join(copy).upper() if rng.random() < 0.2 else "\n ".join(copy)
    texts |= {900: None, 901: "", 902: "  ", 903: "one", 904: "ONE", 905: "one two"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("node", F.lit("clash"))
    out = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs).collect()}
    assert out == brute_groups(texts)
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 140)}


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(8)
    data = rng.standard_normal((1200, 16)) * rng.uniform(0.5, 2, (1200, 1))
    data[100:160] = data[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=10, block_rows=500).collect()
    found = defaultdict(dict)
    for r in out:
        found[r["query_id"]][r["rank"]] = r["vec_id"]
        assert r["score"] == pytest.approx(float(data[r["vec_id"]] @ data[r["query_id"]]))
    assert set(found) == set(range(0, 1200, 20)) and all(set(v) == set(range(1, 11)) for v in found.values())
    hits = 0
    for q, ranks in found.items():
        scores = (data * data[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1200), -scores)) if i != q][:10]
        hits += len(set(best) & set(ranks.values()))
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 600
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://a/c", long), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short")]
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path), "2024-01-01T00:00:00Z")
    rows = {r["page_id"]: r for r in warc.read_archives(manifest).collect()}
    assert len(rows) == 7 and all(r["problem"] is None for r in rows.values())
    for i, url, page in pages:
        payload, r = (page or "").encode(), rows[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if i < 3 else ("response", None))
        assert r["payload"] == (None if i < 3 else payload)


def test_archive_file_is_a_dictionary_and_a_frame_per_record(tmp_path):
    records = [b"WARC/1.1\r\n" + f"record {i} ".encode() * 300 for i in range(200)]
    size = warc.write_archive(f"{tmp_path}/a.warc.zst", records)
    data = (tmp_path / "a.warc.zst").read_bytes()
    assert len(data) == size and int.from_bytes(data[:4], "little") == warc.DICTIONARY_MAGIC
    first = 8 + int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(data[8:first]))
    found, at = [], first
    while at < size:
        frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        found.append(frame.decompress(data[at:]))
        at = size - len(frame.unused_data)
    assert found == records == list(warc.frames(data))


def test_damaged_records_are_named():
    good = warc._record({"page_id": 1, "url": "u", "payload": b"text", "refers_to": None, "digest": hashlib.sha1(b"text").hexdigest()}, "d")
    assert warc.parse(good)["problem"] is None
    assert warc.parse(good.replace(b"text\r", b"tent\r"))["problem"] == "wrong payload digest"
    assert warc.parse(good[:-5])["problem"] == "wrong content length"
    assert warc.parse(b"junk")["problem"] == "no WARC header"


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>%s
<aside>Side</aside><section class="comments"><article class="comment"><p>Nice!</p></article></section>
<form>Mail <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text_of_different_templates(spark):
    bodies = {
        "http://a.example/1": ("<article><h1>Title &amp; more</h1><p>One\n  <b>bold</b>er.<p>Two&nbsp;x</article>", "Title & more\nOne bolder.\nTwo x"),
        "http://a.example/2": ("<article><h1>B</h1><div class=ad>Buy</div><ul><li>i<li>ii</ul></article>", "B\ni\nii"),
        "http://b.example/1": ("<div id='content'><p>Only this</p></div><div>Else</div>", "Only this"),
        "http://c.example/1": ("<div><p>No mark</p></div>", "No mark"),
    }
    rows = [(u, PAGE % body) for u, (body, _) in bodies.items()] + [(None, None), ("http://a.example/3", ""), ("http://d.example", "cut <p>off <b")]
    pages = spark.createDataFrame(rows, "url string, html string").withColumn("text", F.lit("clash"))
    out = {r["url"]: r["text"] for r in html_wrappers.extract_main_text(pages).collect()}
    assert out == {u: text for u, (_, text) in bodies.items()} | {None: "", "http://a.example/3": "", "http://d.example": "cut\noff"}


def test_wrapper_has_optional_and_repeated_groups():
    one, two = (html_wrappers.structure(p) for p in ("<div><h1>a</h1><p>b</p><p>c</p></div>", "<div><p>b</p></div>"))
    assert html_wrappers.expression(html_wrappers.align(one, two)) == "<div>(<h1>#</>)?(<p>#</>)+</>"


def test_layout_class_names_do_not_hide_the_text():
    for page in ('<body class="has-sidebar"><p>Text</p></body>', '<div class="content no-header"><p>Text</p></div>',
                 '<article class="overflow-hidden"><p>Text</p></article>', '<main class="sidebar"><p>Text</p></main>',
                 '<div data-state="not hidden" aria-hidden="false"><p>Text</p></div>'):
        assert html_wrappers.main_text(page, set()) == "Text"
    for page in ('<div hidden><p>Text</p></div>', '<div class="x" hidden=""><p>Text</p></div>', '<div class="wide cookie-notice">Text</div>'):
        assert html_wrappers.main_text(page, set()) == ""


def test_main_region_is_chosen_by_its_text(spark):
    text, teaser = "The text of this page is long enough to matter.", "<article><p>Read on</p></article>"
    rows = [("http://a.example/1", f"<main><p>{text}</p></main>{teaser}"), ("http://a.example/2", f"<main><p>{text}</p></main><p>Else</p>"),
            ("http://a.example/3", f"<div class='content'><p>{text}</p></div>"), ("http://a.example/4", f"<main><article><p>{text}</p></article><p>x</p></main>")]
    out = html_wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [r["text"] for r in out] == [text] * 4


def test_texts_that_stay_the_same_are_no_main_text(spark):
    # Page 5 lacks the notice and page 6 the last line; all pages but one share their heading.
    rows = [(f"http://a.example/{i}", f"<h1>{'Home' if i else 'Start'}</h1>" + "<div class='x'>Best prices</div>" * (i != 5)
             + "".join(f"<p>Text {i} {k}</p>" for k in range(1 + i % 3)) + "<p>Read more</p>" * (i != 6)) for i in range(20)]
    out = {r["url"]: r["text"] for r in html_wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert out == {u: "\n".join(["Home" if i else "Start", *(f"Text {i} {k}" for k in range(1 + i % 3))]) for i, (u, _) in enumerate(rows)}


def test_versions_of_one_article_keep_it(spark):
    article = "".join(f"<p>Paragraph {k} of the article that all versions share.</p>" for k in range(6))
    for mark in ("<article>{}</article>", "<div>{}</div>"):
        rows = [(f"http://a.example/{i}", "<nav>Menu</nav>" + mark.format(f"<p>Changed on day {i}</p>{article}")) for i in range(10)]
        out = html_wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
        assert all(r["text"].count("\n") == 6 and r["text"].startswith("Changed on day") for r in out)


def test_parts_of_an_article_that_are_none_are_left_out():
    for name in ("comment-section", "reader-comments", "ad-slot", "promo-box", "sidebar-left", "related-links"):
        assert html_wrappers.main_text(f'<article><p>Text</p><div class="{name}"><p>Else</p></div></article>', set()) == "Text"
    for name in ("has-sidebar", "no-header", "section-header", "text-block"):
        assert html_wrappers.main_text(f'<article><p>Text</p><div class="{name}"><p>More</p></div></article>', set()) == "Text\nMore"


def test_generated_pages_give_the_texts_put_into_them(spark):
    rng, rows, expected = random.Random(12), [], {}
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    sentence = lambda: " ".join(rng.choices(words, k=rng.randint(8, 30)))
    for host in range(6):
        region = rng.choice(["<main>{}</main>", "<article>{}</article>", "<div class='post content'>{}</div>", "<div id=x>{}</div>"])
        asides = rng.sample(["<nav>Home</nav>", "<div class='cookie-bar'>Cookies</div>", "<footer>Us</footer>", "<ul class=menu><li>One<li>Two</ul>",
                             "<div class='widget'>Most read</div>", "<form>Mail</form>"], k=3)
        for page in range(rng.choice([1, 2, 15])):
            texts = [sentence() for _ in range(rng.randint(1, 8))]
            body = "".join(rng.choice(["<p>{}</p>", "<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>"]).format(t.replace(" ", " \n ", 1)) for t in texts)
            url = f"http://h{host}.example/{page}"
            rows.append((url, f"<html><head><title>T</title></head><body>{asides[0]}{region.format(body)}{asides[1]}{asides[2]}</body></html>"))
            expected[url] = "\n".join(texts)
    out = html_wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r["url"]: r["text"] for r in out} == expected


def test_wrappers_too_large_to_send_give_the_same_texts(spark, monkeypatch):
    rows = [(f"http://h{i % 3}.example/{i}", f"<nav>Menu</nav><article><p>Text {i}</p></article>") for i in range(40)]
    monkeypatch.setattr(html_wrappers, "FEW_CHARACTERS", 0)
    out = html_wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r["url"]: r["text"] for r in out} == {u: f"Text {i}" for i, (u, _) in enumerate(rows)}
