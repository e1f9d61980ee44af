"""Pages, vectors and mixes: small made-up rows against brute force, and odd rows."""

import glob
import gzip
import hashlib
import random
from base64 import b32encode

import numpy as np
import pytest
from pyspark.sql import functions as F

from occasio.llm import html_text, mixing, url_rules, vector_search, warc
from occasio.session import fresh_dir, local_path

PAGES = "page_id long, url string, html string"


def test_longest_rule_wins_and_fits_subdomains(spark):
    urls = ["http://a.example.org/es/1", "HTTP://Example.ORG/en/12?x", "http://example.org", "https://x.com/fr/#a", "http://x.com/de/?q",
            "http://notorg/", None, "no scheme", "http://example.org/fr"]
    rows = url_rules.judge(spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGES)).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "allow"), ("com/fr/", "allow"), ("com/de/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow")]
    assert (rows[1].host, rows[1].path) == ("example.org", "/en/12") and (rows[6].host, rows[6].path) == ("", "")


def test_aliases_carry_decisions(spark):
    pages = spark.createDataFrame([
        (1, "http://x.net/a#top", "<link rel='canonical' href='http://x.com/de/1'>"),
        (2, "http://x.net/b", '<META http-equiv=refresh content="0; url=/a">'),
        (3, "http://x.net/c", '<link href="//x.com/fr/1" rel="canonical">'),
        (4, "http://x.com/de/1", None), (5, "http://x.net/d", ""), (6, "http://x.net/e", "")], PAGES)
    redirects = spark.createDataFrame([("http://x.net/d", "http://x.net/c"), ("http://x.net/d", "http://x.com/de/9"), (None, "x")],
                                      "from_url string, to_url string")
    got = {r.page_id: r.verdict for r in url_rules.judge(pages, redirects=redirects).collect()}
    # Page 5 has an allowed and a blocked alias: allow comes first.
    assert got == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "allow"}
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_links_are_resolved_as_browsers_do(spark):
    base = "HTTP://Y.net/a/b?q#f"
    cases = {"../z": "http://y.net/z", "./c/./d/..": "http://y.net/a/c/", "../../../..": "http://y.net/", "?p=../1": "http://y.net/a/b?p=../1",
             "#g": "http://y.net/a/b?q", "//X.com": "http://x.com/", "/": "http://y.net/", "x..y/": "http://y.net/a/x..y/", "mailto:a@b": None}
    got = spark.createDataFrame([(base, to) for to in cases], "url string, to string").select(
        "to", url_rules.resource(url_rules.resolved(F.col("url"), F.col("to")))).collect()
    assert dict(map(tuple, got)) == cases
    pages = spark.createDataFrame([(1, "http://y.net", "<link rel=canonical href='http://x.com/de/1'>"),
                                   (2, "http://y.net/", None), (3, "http://y.net/q/w", "<link rel=canonical href='..'>")], PAGES)
    assert {r.verdict for r in url_rules.judge(pages).collect()} == {"block"}


def test_large_archives_are_read_whole(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = spark.createDataFrame([(i, f"http://x/{i}", fake * (i % 3) + f"{i}" * 200) for i in range(200)], PAGES)
    path = fresh_dir(spark, "test_archives")
    warc.write_archives(pages, path)
    for name in "ab":
        (tmp_path / f"{name}.warc").write_bytes(b"".join(gzip.open(f).read() for f in sorted(glob.glob(f"{local_path(path)}/*.gz"))))
    # Small splits, as large files have.
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5000")
    try:
        rows = warc.read_archives(spark, str(tmp_path)).groupBy("record_id", "payload_digest").count().collect()
    finally:
        spark.conf.set(setting, before)
    assert len(rows) == 200 and {r["count"] for r in rows} == {2}


def test_archives_reject_version_lines_in_payloads(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [fake, fake * 3 + "tail", None, "", "WARC/1.1\r\n", "WARC/1.1\r\nx" * 3, fake, "é\r\n\r\n" + fake, "é" * 100_000]
    pages = spark.createDataFrame([(i, "http://x/\r\nWARC-Type: fake", h) for i, h in enumerate(html)], PAGES)
    for parts in (1, 4):
        path = fresh_dir(spark, "test_archives")
        warc.write_archives(pages.repartition(parts), path, records_per_file=5)
        rows = {int(r.record_id.strip("<>").split(":")[-1]): r for r in warc.read_archives(spark, path).collect()}
        assert sorted(rows) == list(range(len(html)))
        for i, h in enumerate(html):
            payload = (h or "").encode()
            assert rows[i].payload_bytes == len(payload)
            assert rows[i].payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        assert {i: r.refers_to for i, r in rows.items() if r.type == "revisit"} == {3: "<urn:page:2>", 6: "<urn:page:0>"}
    path = fresh_dir(spark, "test_archives")
    warc.write_archives(pages, path, revisit_bytes=10)
    assert warc.read_archives(spark, path).where("type = 'revisit'").count() == 1
    path = fresh_dir(spark, "test_archives")
    warc.write_archives(pages.limit(0), path)
    assert warc.read_archives(spark, path).count() == 0


def test_article_is_taken_out_of_its_page(spark):
    page = ("<html><head><title>t</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><div class='cookie-notice'>Cookies!</div>"
            "<nav><a href=/>Home</a></nav>{}<aside>More</aside><form><p>Mail</form><script>x='<p>no</p>'</script><footer>(c)</footer>")
    article = "<article><h2>A &amp; B</h2><p>One   <b>t</b>wo<br>three<p>Last<div class=comments><p>troll</div></article>"
    plain = "<div id=c{0}><h2>A &amp; B</h2><p>One   <b>t</b>wo<br>three<p>Last {0}</div><div id=legal>Same everywhere</div>"
    rows = [(1, "http://a/1", page.format(article)), (2, None, None), (3, "http://a/2", ""), (4, "x", "just text &lt;3")]
    rows += [(10 + i, f"http://b/{i}", page.format(plain.format(i))) for i in range(5)]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    text = "A & B\n\nOne two three\n\nLast"
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and got[4][0] == "just text <3"
    assert all(got[10 + i][0] == f"{text} {i}" for i in range(5))
    assert html_text.extract(spark.createDataFrame([], PAGES)).count() == 0


def test_repeated_text_in_an_article_belongs_to_the_template(spark):
    page = "<body><article><h1>Title {0}</h1>{1}<p>Get our letter every week!</p>{2}</article><footer>(c)</footer>"
    rows = [(i, f"http://c/{i}", page.format(i, f"<p>First {i}</p>" * (i % 3), f"<p>Last {i}</p>")) for i in range(9)]
    # Copies of one article under other addresses are no template.
    rows += [(20 + i, f"http://d/{i}", f"<nav>{i}</nav><article><p>Copied</p></article>") for i in range(9)]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == "\n\n".join([f"Title {i}", *[f"First {i}"] * (i % 3), f"Last {i}"]) for i in range(9))
    assert all(got[20 + i] == "Copied" for i in range(9))


def test_frequent_values_are_not_template(spark):
    cells = [["yes"] * (1 + i % 3) + [f"v{i}"] + ["no"] * (1 + i % 2) for i in range(12)]
    rows = [(i, f"http://e/{i}", "<table><tr>" + "".join(f"<td>{c}" for c in row) + "</table><p class=end>The end</p>") for i, row in enumerate(cells)]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == "\n\n".join(row) for i, row in enumerate(cells))


def test_classes_keep_order_and_slot():
    # 2 holds 4 and 6, which occur equally often; 8 does too, but in another slot.
    assert html_text.token_classes([8, 6, 4, 2, 10], [10, 2, 2, 0, 0], ["b", "b", "b", "a", "a"], [9, 3, 2, 1, 8]) == (
        [8, 4, 6, 2, 10], [0, 1, 1, 2, 2])
    assert html_text.misplaced({4: [1, 3], 6: [2, 4]}, [4, 6]) == set()
    assert html_text.misplaced({2: [1], 4: [9], 6: [3], 8: [5]}, [2, 4, 6, 8]) == {4}
    assert html_text.accepted([2, 4, 6, 8], [0, 0, 1, 1], {2}, {8}) == [2, 4]


@pytest.mark.parametrize("wrapper", ["<div class='with-sidebar'>{}</div>", "<div id=content class=has-sidebar>{}</div>", "<form>{}</form>",
                                     "<form><div class=has-sidebar>{}</div></form>"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_wrappers_do_not_hide_the_article(wrapper, article):
    text = "<h1>Title</h1><p>A long first paragraph.</p><p>And one more.</p>"
    around = "<div class=sidebar><p>Other news</p></div><div class=comments><article><p>A comment, longer than all of the text above it, but no article</p></article></div>"
    want = "Title\n\nA long first paragraph.\n\nAnd one more."
    if "<div>" in article:
        around = "<div class=sidebar><p>Other news</p></div>"
    for html in (wrapper.format(article.format(text) + around), article.format(wrapper.format(text)) + around):
        assert html_text.main_text(f"<body><div>Site</div>{html}</body>" if "<div>" not in article else html, set(), set()) == want


@pytest.mark.parametrize("name, kept", [("id='search-for-truth'", True), ("class='notice-of-rights'", True), ("id=share_prices", True),
                                        ("class=comments", False), ("class='post user-comments-list'", False), ("id=related-posts", False),
                                        ("class=ad2", False), ("class='Newsletter__signup'", False)])
def test_parts_of_an_article_go_only_if_their_whole_name_says_so(name, kept):
    page = f"<article><h1>Title</h1><p>A first paragraph of the article.</p><section {name}><p>Inside</p></section></article>"
    assert ("Inside" in html_text.main_text(page, set(), set())) == kept


def test_references_are_decoded_before_their_text_is_joined():
    page = "<article><p>&<b>lt;</b> &lt;b&gt; &amp;amp; caf&eacute; &#x41;</p></article>"
    assert html_text.main_text(page, set(), set()) == "&lt; <b> &amp; caf\u00e9 A"


def test_broken_markup_is_read_in_one_pass():
    for html in ("<" * 50_000, "<a b=\"" * 5_000, "<div>" * 20_000 + "x", "<p>x<a href='y", "<!-- open"):
        assert isinstance(html_text.main_text(html, set(), set()), str)


@pytest.mark.parametrize("k", [1, 10])
def test_search_equals_brute_force(spark, k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(-40, 40, (300, 24))
    matrix[5:15] = matrix[5]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(900, None), (None, [1] * 24), (901, []), (902, [1, 2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = sorted(vector_search.nearest(table, table.where("vec_id % 5 = 0"), k, block_rows=50, query_rows=20).collect())
    scores = matrix @ matrix.T
    want = []
    for q in range(0, 300, 5):
        order = [i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:k]
        want += [(q, rank + 1, int(i), int(scores[q, i])) for rank, i in enumerate(order)]
    assert [tuple(r) for r in got] == want
    assert vector_search.nearest(table.limit(0), table).count() == 0


def test_quantised_leaves_out_what_is_not_finite(spark):
    rows = spark.createDataFrame([([0.5, -0.0001],), ([float("nan")],), ([None, 1.0],), ([float("inf")],), (None,)], "v array<float>")
    assert [r[0] for r in rows.select(vector_search.quantised(rows.v)).collect()] == [[512, -1], None, None, None, None]


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_targets(spark, seed):
    rng = random.Random(seed)
    names = [f"s{i}" for i in range(7)] + [None]
    rows = [(i, rng.choices(names, [40, 9, 3, 5, 5, 1, 2, 4])[0], " ".join(["w"] * rng.randrange(30))) for i in range(3000)]
    rows += [(5000, "s0", None), (None, "s1", "x y"), (5001, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    want, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        capped = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not capped:
            want |= {s: level * weight[s] for s in free}
            break
        want |= {s: 2 * sizes[s] for s in capped}
        left -= sum(2 * sizes[s] for s in capped)
        free -= capped
    for s in order:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 30
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix(docs.limit(0)).count() == 0
    clashing = docs.withColumns({c: F.lit(7) for c in ("mix_copies", "mix_copy", "mix_id", "col", "row", "copies")})
    assert mixing.mixed_documents(clashing).columns == clashing.columns
    assert mixing.mixed_documents(clashing).where("mix_copies = 7 and row = 7").count() == mixed.count()
