import base64
import gzip
import hashlib
import io
import time

import pytest

from rivulet.llm import html_text, queries, warc
from rivulet.session import new_output_dir

PAGES = [(1, "http://a.example/", "<p>x</p>"), (2, None, None), (3, "http://a.example/b c\r\nd", ""),
         (4, "u", "<p>x</p>"), (5, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\nlong é" * 500), (5, "u", "other"),
         (6, "u", "<p>x</p>"), (6, "u", "<p>x</p>")]


def test_archive_round_trip(spark):
    path = new_output_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    captures = warc.assemble(warc.read_records(spark, path)).collect()
    assert len(captures) == len({(p[0], p[2]) for p in PAGES})
    assert all(c.request and c.response and len(c.metadata) >= 1 for c in captures)
    by_id = {c.capture_id: c for c in captures}
    for c in captures:
        whole = by_id[c.response.refers_to] if c.response.type == "revisit" else c
        payload = bytes(whole.response.payload)
        assert whole.response.type == "response"
        assert c.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert any(p[0] == int(c.metadata[0].fields["page-id"]) and (p[2] or "").encode() == payload for p in PAGES)
    # Of equal payloads, the largest id is whole.
    kinds = {(int(c.metadata[0].fields["page-id"]), c.response.type) for c in captures}
    assert kinds == {(1, "revisit"), (4, "revisit"), (6, "response"), (2, "revisit"), (3, "response"), (5, "response")}


def test_round_trip_report_names_the_whole_capture(spark, tmp_path):
    pages = [*dict.fromkeys(PAGES), (None, "u", "<p>x</p>"), (None, None, "alone")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {(r.page_id, r.payload_digest): (r.payload_bytes, r.record_type, r.refers_to)
             for r in queries.archive_round_trip(spark, str(tmp_path)).collect()}
    expected = {}
    for number, _, html in pages:
        data = (html or "").encode()
        latest = max((p[0] for p in pages if (p[2] or "") == (html or "") and p[0] is not None), default=None)
        kind = ("response", None) if number == latest else ("revisit", latest)
        expected[number, base64.b32encode(hashlib.sha1(data).digest()).decode()] = (len(data), *kind)
    assert found == expected


def test_small_payloads_are_written_whole(spark):
    path = new_output_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame(PAGES[:4], "page_id long, url string, html string"), path, least_revisit_bytes=100)
    assert warc.read_records(spark, path).where("type = 'revisit'").count() == 0


def test_gzip_members_and_broken_archives():
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n\r\n"
    joined = gzip.compress(record) + gzip.compress(record)
    stream = io.BufferedReader(warc._Gunzip(joined))
    assert [block for _, block in warc.parse_records(stream)] == [b"abc\r\n", b"abc\r\n"]
    with pytest.raises(ValueError, match="a record starts with"):
        list(warc.parse_records(io.BytesIO(b"no archive")))


# The pages below are made up.
ARTICLE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<div id=menu><a href=x>Home page. Very long, menu; text</a></div><div class="cookie-notice">We use, cookies. Really.</div>
<div><h1>Heading</h1><p>First &amp; long paragraph,   with text. <b>And</b> more.<p>Short<ul><li>one<li>two</ul>
<blockquote>Quote &lt;here&gt;</blockquote></div><div><a>link</a></div><form>Name <input></form>
<section class=comments><p>Nice article, thanks. I love it, really.</section><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_out_everything_around_the_article():
    assert html_text.main_text(ARTICLE) == "Heading\nFirst & long paragraph, with text. And more.\nShort\none\ntwo\nQuote <here>"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>x", "x"), ("<body>a<br>b &lt; c<script>x</scr", "a b < c"), ("<nav>a</nav>", ""),
    ("<p>cut <b", "cut")])
def test_odd_pages(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("around", ["article", "main", "div"])
@pytest.mark.parametrize("inner", ["<ul>{}</ul>", "<table>{}</table>", "<div>{}</div>"])
def test_an_element_with_most_of_the_text_is_not_the_whole_article(around, inner):
    item = {"<ul>{}</ul>": "li", "<table>{}</table>": "td", "<div>{}</div>": "p"}[inner]
    long = [f"Part {i} of the text, which is long, and has some marks." for i in range(12)]
    body = inner.format("".join(f"<{item}>{x}</{item}>" for x in long))
    html = (f"<body><div><a>Other page</a></div><{around}><h1>Heading</h1><p>An introduction, in short.</p>{body}<p>End.</p>"
            f"</{around}><div><a>One more page</a></div></body>")
    assert html_text.main_text(html).split("\n") == ["Heading", "An introduction, in short.", *long, "End."]


@pytest.mark.parametrize("name", ["site has-sidebar", "content no-sidebar", "search-page", "menu-open", "has-comments"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_name_alone_leaves_out_no_article(name, tag):
    text = [f"Part {i} of the text, which is long, and has some marks." for i in range(4)]
    html = (f'<body><div class="{name}"><div class="sidebar"><p>Other, shorter text.</p></div><{tag}><h1>Heading</h1>'
            f'{"".join(f"<p>{x}</p>" for x in text)}</{tag}></div><div class="menu"><a>Other page</a></div></body>')
    assert html_text.main_text(html).split("\n") == ["Heading", *text]


@pytest.mark.parametrize("around", ["article", "main"])
def test_an_article_keeps_its_text_whatever_the_element_is_called(around):
    text = [f"Part {i} of the text, which is long, and has some marks." for i in range(4)]
    for name in sorted(html_text.LEFT_OUT_NAMES):
        html = (f'<body><{around}><h1>Heading</h1><div class="post-body no-{name}">{"".join(f"<p>{x}</p>" for x in text)}</div>'
                f'</{around}><div class="{name}"><p>Something else.</p></div></body>')
        assert html_text.main_text(html).split("\n") == ["Heading", *text], name


def test_unclosed_elements_take_linear_time():
    start = time.process_time()
    assert html_text.main_text("<div>word " * 100_000).count("word") >= 1
    assert html_text.main_text("<div><b>word, </i> " * 30_000).count("word") >= 1
    assert time.process_time() - start < 20


@pytest.mark.parametrize("tag", ["article", "div"])
def test_long_comments_are_left_out(tag):
    comments = "".join(f"<{tag}><p>I think, as number {i}, that this is a good text.</p></{tag}>" for i in range(5))
    html = f'<body><{tag}><h1>Heading</h1><p>A short text, with marks, of its own.</p></{tag}><div id="comments">{comments}</div></body>'
    assert html_text.main_text(html) == "Heading\nA short text, with marks, of its own."


def test_an_advertisement_longer_than_the_article_is_left_out():
    html = '<body><div class="ad"><p>Buy this, and that, now. It is good, cheap and new.</p></div><article><p>Short.</p></article></body>'
    assert html_text.main_text(html) == "Short."


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([(1, ARTICLE, "old"), (1, None, None)], "page_id long, html string, text string")
    rows = html_text.extract_text(pages).collect()
    assert [r.text.startswith("Heading") if r.html else r.text == "" for r in rows] == [True, True]
    assert html_text.extract_text(pages.limit(0)).count() == 0
