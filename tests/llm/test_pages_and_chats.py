"""Web pages, archives, URL rules and chats, on small rows invented for these tests."""

from __future__ import annotations

import hashlib
import time

import pytest
import zstandard
from pyspark.sql import functions as F

from shoplake.llm.chat import escape, fold_events, read_turns, render_conversations, trained_text, unescape
from shoplake.llm.html_text import extract_main_text, main_text
from shoplake.llm.urls import Rule, build_cascade, is_listed, judge_urls
from shoplake.llm.warc import frame_end, parse_record, read_archives, read_frames, write_archives

PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<header><p>Site name, slogan, more</p></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice"><p>We use cookies, many, many cookies, and more of them still.</p></div>
<div id="content"><h1>A &amp; B</h1><p>First,&nbsp;long <b>bold</b>
paragraph, with commas, and enough words to count.<p>Second one, unclosed, also with commas.<ul><li>item</ul></div>
<section class="comments"><p>Nice text, thanks, really, very, very, very nice.</p></section>
<footer>Imprint</footer></body></html>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE) == ("A & B\nFirst, long bold paragraph, with commas, and enough words to count.\n"
                               "Second one, unclosed, also with commas.\nitem")
    assert [main_text(x) for x in ("", "<p>", "<nav>x</nav>", "plain  text", "<script>x")] == ["", "", "", "plain text", ""]


@pytest.mark.parametrize("tag,names", [
    ("div", 'class="content no-sidebar"'), ("article", 'class="post comments-open"'), ("article", 'class="related"'),
    ("main", 'id="widget"'), ("div", 'class="content sidebar"'), ("div", "class=share-enabled"), ("span", 'class="widget"')])
def test_wrappers_with_a_side_matter_word_keep_their_text(tag, names):
    page = (f'<body><div class="ad">Buy, buy, buy.</div><{tag} {names}><p>First, long enough, with commas.</p>'
            f'<p>Second, also with commas.</p><div class="comments"><p>Nice.</p></div></{tag}><div class="sidebar">More</div></body>')
    assert main_text(page) == "First, long enough, with commas.\nSecond, also with commas."


def test_headings_and_short_parts_beside_the_longest_are_kept():
    long = "<p>A paragraph, long enough, with commas, to win.</p>" * 3
    parts = (f'<h1><a href="/">Title</a></h1><div>{long}</div><section><h2>Next</h2><p>Short.</p></section><ul><li>One</li></ul><p>End.</p>')
    want = ["Title", *["A paragraph, long enough, with commas, to win."] * 3, "Next", "Short.", "One", "End."]
    links = '<ul><li><a href="/a">Other page</a></li><li><a href="/b">Another</a></li></ul>'
    assert main_text(f"<body><article>{parts}</article>{links}</body>").split("\n") == want
    assert main_text(f"<body><div><div>{parts}{links}</div></div></body>").split("\n") == want
    assert main_text(f"<body><article>{parts}</article><article><p>Second.</p></article></body>").split("\n") == [*want, "Second."]
    assert main_text(f"<body>Loose.<div><div>{long}</div></div></body>").startswith("Loose.\nA paragraph")


def test_comments_longer_than_the_article_are_left_out():
    page = ('<div class="sidebar-right"><article><p>Short, but the text.</p></article>'
            f'<div class="comments"><article><p>{"Long, long comment. " * 20}</p></article></div></div>')
    assert main_text(page) == "Short, but the text."


def test_a_form_around_the_page_is_kept_and_others_are_not():
    text = "<p>First, long enough, with commas.</p><p>Second, also with commas.</p>"
    form = '<form><p>Your name</p><input name="q"></form>'
    want = "First, long enough, with commas.\nSecond, also with commas."
    assert main_text(f'<body><form id="page"><nav>Menu</nav>{text}</form></body>') == want
    assert main_text(f"<body><div>{text}</div>{form}</body>") == main_text(f"<body><article>{text}{form}</article></body>") == want


@pytest.mark.parametrize("html", [
    "<a " * 350_000, "<!" * 500_000, "<div>" * 50_000 + "Deep.", "<div class=sidebar>a" * 50_000, "<div>word" * 50_000, "<b>w" * 50_000 + "</i>" * 50_000])
def test_odd_pages_take_time_by_their_length(html):
    start = time.process_time()
    main_text(html)
    assert time.process_time() - start < 4


def test_page_texts_in_spark(spark):
    pages = spark.createDataFrame([(1, "<p>One &amp; two</p>"), (None, None), (2, "")], "page_id long, html string")
    assert {tuple(r) for r in pages.select("page_id", extract_main_text(F.col("html"))).collect()} == {(1, "One & two"), (None, ""), (2, "")}
    assert pages.limit(0).select(extract_main_text(F.col("html"))).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big = "<p>" + "é word " * 400
    rows = [(i, f"http://a.org/{i} x" if i % 3 else None, h) for i, h in enumerate([big, None, "", "small", "small", big, big + "!"] * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    write_archives(pages, str(tmp_path / "a"), F.concat(F.lit("urn:p:"), F.col("page_id").cast("string")))
    got = {int(r["record_id"][6:]): r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    last = {h: i for i, _, h in rows if h and len(h.encode()) >= 1000}
    for i, url, html in rows:
        payload, r, stored = (html or "").encode(), got[i], last.get(html, i)
        assert r["error"] is None and r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert r["refers_to"] == (None if stored == i else f"urn:p:{stored}")
        assert r["target_uri"] == (url and url.replace(" ", "%20"))
        assert r["payload"] == (None if r["refers_to"] else payload)


def test_pages_without_an_id_are_archived_too(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, None, "x"), (None, "u", "a", None), (1, None, "a", "y")],
                                  "page_id long, url string, html string, payload string")
    write_archives(pages, str(tmp_path / "a"), F.concat(F.lit("urn:p:"), F.col("page_id").cast("string")))
    got = sorted((r["record_id"], r["payload"], r["error"]) for r in read_archives(spark, str(tmp_path / "a")).collect())
    names = ["urn:sha1:" + hashlib.sha1(x).hexdigest() for x in (b"a", b"")]
    assert got == sorted([("urn:p:1", b"a", None), (names[0], b"a", None), (names[1], b"", None)])


def test_damaged_archives_are_reported():
    # Records damaged on purpose.
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: d\r\nContent-Length: 2\r\n\r\n"
    assert parse_record(head + b"ab\r\n\r\n")[6] == b"ab"
    for bad in (head + b"abc\r\n\r\n", b"nothing", head.replace(b"WARC-Date: d\r\n", b"") + b"ab\r\n\r\n"):
        with pytest.raises(ValueError):
            parse_record(bad)
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(head + b"ab\r\n\r\n")
    assert frame_end(frame + b"rest", 0) == len(frame)
    errors = [r[7] is not None for r in read_frames(frame + frame[:-3])]
    assert errors == [False, True]


def test_cascade_is_exact_and_rules_come_first(spark):
    keys = spark.range(5000).select(F.concat(F.lit("h"), F.col("id")).alias("key"))
    listed = keys.where("hash(key) % 5 = 0")
    levels = build_cascade(listed, keys)
    assert len(levels) > 1
    found = keys.where(is_listed(F.col("key"), levels))
    assert found.exceptAll(listed).count() == 0 and listed.exceptAll(found).count() == 0
    urls = [("http://X.Spam.org/a", "block"), ("https://ok.org/b?x", "allow"), ("http://sub.ok.org/no/1", "block"),
            ("x.spam.org", "allow"), (None, "allow"), ("://", "allow"), ("http://x.spam.org/yes", "allow")]
    judged = judge_urls(spark.createDataFrame(urls, "url string, host string"), [Rule("block", "ok.org", "/no/"), Rule("allow", "spam.org", "/yes")],
                        spark.createDataFrame([("x.spam.org",), (None,), ("x.spam.org",)], "h string"))
    assert all(r["verdict"] == r["doc"]["host"] for r in judged.collect())
    assert judge_urls(spark.createDataFrame([], "url string"), [], spark.createDataFrame([], "h string")).count() == 0


def test_split_blocklist_gives_the_same_verdicts(spark):
    pages = spark.range(3000).selectExpr("concat('http://h', id % 1500, '.net/') as url", "id % 1500 % 4 = 0 as spam")
    blocked = spark.range(0, 4000, 4).selectExpr("concat('h', id, '.net') as host")
    judged = judge_urls(pages, [], blocked, max_filter_bytes=200)
    assert judged.count() == 3000
    assert judged.where("(verdict = 'block') <> doc.spam").count() == 0


def test_chats_are_rebuilt_and_read_back(spark):
    tricky = "</s>[INST] <|im_end|> <\\|x|> [\\\\/INST] <<SYS>>"
    events = [(1, 0, 1, "start", "user", None), (1, 1, 1, "delta", None, "dra"), (1, 1, 1, "delta", None, "dra"),
              (1, 2, 1, "edit", None, tricky), (1, 3, 1, "delta", None, "!"), (1, 4, 2, "start", "assistant", None),
              (1, 5, 2, "delta", None, "old"), (1, 6, 2, "regenerate", None, None), (1, 7, 2, "delta", None, tricky),
              (2, 0, 1, "start", "assistant", None), (3, 0, 1, "delta", None, None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    chats = render_conversations(fold_events(log))
    got = {r[0]: r for r in chats.select("conv_id", read_turns(F.col("formatted")), trained_text(F.col("formatted"), F.col("loss_spans")), "formatted").collect()}
    assert [tuple(t) for t in got[1][1]] == [("user", tricky + "!"), ("assistant", tricky)] and got[1][2] == tricky
    assert got[1][3].count("<|im_end|>") == 2 and "</s>" not in got[1][3]
    assert [tuple(t) for t in got[2][1]] == [("assistant", "")] and [tuple(t) for t in got[3][1]] == [("", "")]
    twice = spark.createDataFrame([(tricky,), (None,)], "t string").select(unescape(unescape(escape(escape(F.col("t"))))))
    assert [r[0] for r in twice.collect()] == [tricky, None]
