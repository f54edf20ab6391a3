"""Benchmark leaks, page texts, archives and preference pairs on rows made up for the tests."""

import gzip
import io
import os
import random
import time
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstar.llm import decontamination, text_arrays
from cabstar.llm.decontamination import benchmark_leaks, build_indexes, drop_leaked
from cabstar.llm.page_text import extract_pages, infer_wrapper, main_text, regular_expression
from cabstar.llm.preferences import format_preferences
from cabstar.llm.web_archive import _filesystem, archive_pages, parse_record, read_archives, records_of_stream, warc_record


def test_leaks_are_found_wherever_they_lie(spark):
    rng = random.Random(2)

    def text(n):
        return " ".join(f"w{int(rng.paretovariate(0.4)) % 9000}" for _ in range(n))

    items = [(i, text(rng.choice((12, 40, 300)))) for i in range(60)] + [(90, None), (91, "too short"), (None, text(20))]
    docs, want = [], set()
    for i in range(300):
        body = text(rng.choice((0, 30, 2000)))
        if i % 5 == 0:
            item = items[rng.randrange(60)]
            at = rng.randrange(len(body) + 1)
            body = f"{body[:at]}. {item[1].upper()}! {body[at:]}"
            want.add((i, item[0]))
        elif i % 5 == 1:  # the question alone is no leak
            body += " " + " ".join(items[i % 60][1].split()[:5])
        docs.append((i, body))
    docs.append((1000, None))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()} == want
    assert drop_leaked(docs, benchmark).count() == 301 - len(want)
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_other_scripts(spark):
    # Items and documents made up for the test.
    items = [(1, "Paris"), (2, "four words, no more"), (3, "今天天气很好我们去公园散步吧"), (4, "eins zwei — drei vier…fünf sechs"), (5, "?!"), (6, None)]
    docs = [
        (1, "The capital of France:\n  PARIS.\nThat is all."), (2, "A visit to Paris in spring"), (3, "four words – no more"),
        (4, "他说：今天天气很好，我们去公园散步吧。然后走了"), (5, "null eins zwei-drei vier fünf sechs sieben"), (6, "今天我们去公园"), (7, ""), (8, None), (9, "paris"),
    ]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (3, 2), (4, 3), (5, 4), (9, 1)]


def test_bounds_in_slices_change_nothing(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(6, 40)))) for i in range(60)]
    texts = [" ".join(t for _ in range(30) for t in (" ".join(rng.choices(words, k=150)), rng.choice(items)[1])) for _ in range(3)]
    index = build_indexes([(*item, None) for item in items])[0][0]
    data = text_arrays.word_hashes(*next(text_arrays.text_blocks(pa.array(texts)))[1:], text_arrays.ALPHANUMERIC)
    whole = {(row, item) for row, _, item, _ in index.candidates(*data)}
    monkeypatch.setattr(decontamination, "HELD_BOUNDS", 1)
    assert {(row, item) for row, _, item, _ in index.candidates(*data)} == whole
    assert len(whole) > 20


def test_answers_must_leak_too(spark):
    question, answer = "what is the tallest of all the hills near the old harbour town", "mount example of the north"
    benchmark = spark.createDataFrame([(1, question, answer)], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, question), (2, f"{question}? {answer}.")], "doc_id long, text string")
    assert [r["doc_id"] for r in benchmark_leaks(docs, benchmark, least_score=0.5).collect()] == [2]


PAGE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body class=menu><nav><ul><li><a>Home</a></ul></nav>"
    "<header><h2>Site</h2></header><div class='cookie-notice'>We use cookies</div><article><header><h1>Head &amp; tail</h1></header>"
    "<p>One <b>bo</b>ld\n line<br>two<p>caf&eacute;&nbsp;x<div class=ad>Buy</div><form>Mail</form><!-- no --><p>a &lt; b"
    "<section id=comments><p>First!</section></article><aside>More</aside><footer>(c)</footer></body></html>"
)


def test_main_text_of_a_page():
    assert main_text(PAGE) == "Head & tail One bold line two café x a < b"
    assert main_text("") == "" and main_text("<p>open <a href='x") == "open <a href='x"


def test_names_are_only_hints_for_the_main_text():
    story = "<article><p>Long story</p><section id=related-work>Earlier work</section><div id=search-methods>How</div></article>"
    for around in ("<form>{}</form>", "<div class='has-sidebar'>{}</div>", "<div class=sidebar>{}</div>"):
        assert main_text(around.format(story)) == "Long story Earlier work How"
    assert main_text("<aside><article>Teaser</article></aside><div>Text</div>") == "Text"
    assert main_text("<div>The text itself, at length</div><article>Teaser</article>") == "The text itself, at length Teaser"


def test_articles_in_unusual_places():
    assert main_text('<article class="post sidebar-right"><p>Story</p></article>') == "Story"
    page = "<body><form action=x><div class=nav>Home</div><div id=c><h1>Title</h1><p>Story</p></div></form></body>"
    assert main_text(page) == "Title Story"
    assert main_text("<div><p>Story</p><form>Your name</form></div>") == "Story"


def test_broken_pages_take_no_time():
    start = time.monotonic()
    cut = "<p>Story</p><a " + " ".join(f"data-{i}=\"{i}'" for i in range(2000))
    assert main_text(cut).startswith("Story")
    for part in ("<a ", "<a '", '<a "x" ', "<div>", "<!-", "<script "):
        main_text(part * 50_000)
        main_text(part * 50_000 + ">")
    assert time.monotonic() - start < 20


def test_sentences_that_articles_share_stay(spark):
    def page(i):
        lines = [f"Line {i} {k} of a story" for k in range(5)]
        return f"<div class=top>Site</div><article><h1>News</h1><p>{lines[0]}</p><p>As we said before.</p><p>{' '.join(lines)}</p></article>"

    rows = [(i, f"http://h{i % 2}.example.com/", page(i)) for i in range(6)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r["text"].startswith(f"News Line {r['page_id']} 0 of a story As we said before. Line") for r in got) and len(got) == 6


def test_template_texts_within_an_article_are_left_out(spark):
    def page(body):
        return f"<article><p>{body}</p><div class=letter>Get our letter</div></article>"

    bodies = ["A tale of two towns", "Rain is expected later this week", "How to bake bread at home"]
    pages = spark.createDataFrame([(i, "http://h.example.com/", page(b)) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_pages(pages).collect()} == dict(enumerate(bodies))


def test_all_pages_of_a_host_count(spark):
    def page(i):
        notice = "<div class=strip>Closed on public holidays</div>" if i % 50 == 7 else ""
        return f"<div class=top>Daily News Site</div>{notice}<div class=x><p>Story {i} of <a>town {i * i}</a>.<p>Line {i}</div>"

    rows = [(i, "http://h.example.com/", page(i)) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    got = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert got == {i: f"Story {i} of town {i * i}. Line {i}" for i in range(300)}


def test_near_copies_have_no_template_in_common(spark):
    story = "<p>" + "<p>".join(f"Part {i} of the story tells what became of house {i * 7}." for i in range(8)) + "<p>Again.<p>Again."
    rows = [(i, "http://h.example.com/", f"<div class=x>{story}<p>Offer {i}</div>") for i in range(12)]
    rows.append((99, "http://i.example.com/", "<div><p>Again.<p>Again.</div>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert got == {i: main_text(html) for i, _, html in rows} and got[3].endswith("Again. Again. Offer 3") and got[99] == "Again. Again."


def test_wrappers_tell_the_template_from_the_text(spark):
    def page(body):
        return f"<div class=top>Daily News Site</div><div class=x>{body}</div><div class=end>All about us</div>"

    bodies = ["<p>one</p>", "<p>two</p><p>more</p><p>lines</p>", "<h1>Big</h1><p>three</p>"]
    wrapper = regular_expression(infer_wrapper([page(b) for b in bodies]))
    assert "Daily\\ News\\ Site" in wrapper and "one" not in wrapper.replace("#TEXT", "") and ")?" in wrapper
    rows = [(i, "http://h.example.com/1", page(b), 0) for i, b in enumerate(bodies)]
    rows += [(7, None, None, 0), (8, "nonsense", "", 0), (9, "http://i.example.com", PAGE, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_pages(pages).collect()}
    assert [got[i][0] for i in range(3)] == ["one", "two more lines", "Big three"]
    assert got[7] == got[8] == ("", 0) and got[9][1] == len(main_text(PAGE))


def test_archives_give_the_pages_back(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 3_000_000, "\r\n\r\nWARC/1.1"]
    pages = spark.createDataFrame([(i, f"http://e.example.com/{i}\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in read_archives(archive_pages(pages.repartition(2))).collect()}
    assert [rows[i]["refers_to"] for i in range(6)] == [1, None, 3, None, None, None]
    for i, text in enumerate(html):
        assert rows[i]["payload_bytes"] == len((text or "").encode())
        assert rows[i]["record_type"] == ("revisit" if i in (0, 2) else "response")
        assert i in (0, 2) or bytes(rows[i]["payload"]) == (text or "").encode()
    assert rows[0]["payload_digest"] == rows[1]["payload_digest"] and len(rows[0]["payload_digest"]) == 32
    small = read_archives(archive_pages(pages, least_bytes=5)).where("record_type = 'revisit'").collect()
    assert [r["page_id"] for r in small] == [0]
    assert read_archives(archive_pages(pages.limit(0))).count() == 0


def test_each_row_of_a_repeated_page_has_one_record(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (2, "b"), (None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit(None).cast("string"))
    got = read_archives(archive_pages(pages)).select("page_id", "payload_bytes", "refers_to").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [(1, 1, 2), (1, 1, 2), (2, 1, None), (None, 1, 2), (2, 1, None), (None, 0, None)])
    )


def test_streams_of_one_and_of_many_members():
    records = [warc_record(i, None, os.urandom(i * 700_000), "D", None, "d") for i in range(4)]
    one, many = gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))
    assert list(records_of_stream(io.BytesIO(one))) == list(records_of_stream(io.BytesIO(many))) == records
    assert parse_record(records[2])[:2] == (2, 1_400_000)
    with pytest.raises((ValueError, zlib.error)):
        list(records_of_stream(io.BytesIO(gzip.compress(records[3][:-9]))))


CHAT = "conv_id long, turn long, role string, text string"


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def test_preferences_share_their_prefix_once(spark):
    # Chat turns made up for the test.
    shared = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes?"), (1, 2, "user", "<|im_end|>")]
    chosen = [*shared, (1, 3, "assistant", "good"), (1, 4, "user", "ok"), (2, 0, "user", None), (3, 0, "user", "only")]
    rejected = [*shared, (1, 3, "assistant", "bad one"), (2, 0, "user", None), (None, None, None, None)]
    frames = [spark.createDataFrame(rows, CHAT).withColumn("part", F.lit(9)) for rows in (chosen, rejected)]
    got = {r["conv_id"]: r for r in format_preferences(*frames).collect()}
    assert got[1]["prompt"] == turn("user", "hi") + turn("assistant", "yes?") + turn("user", "< |im_end|>")
    assert got[1]["chosen"] == turn("assistant", "good") + turn("user", "ok")
    assert got[1]["rejected"] == turn("assistant", "bad one")
    for side, text in (("chosen", "good"), ("rejected", "bad one")):
        (span,) = got[1][f"{side}_spans"]
        assert got[1][side][span["start"] : span["end"]] == text + "<|im_end|>\n"
    assert (got[2]["prompt"], got[2]["chosen"], got[2]["rejected"]) == (turn("user", ""), "", "")
    assert (got[3]["prompt"], got[3]["chosen"], got[3]["rejected"]) == ("", turn("user", "only"), "")
    assert got[None]["rejected"] == turn("", "")


def test_long_conversations_continue_in_further_rows(spark):
    rows = spark.range(25).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    worse = rows.withColumn("text", F.when(F.col("turn") == 17, "other").otherwise(F.col("text")))
    parts = format_preferences(rows, worse, turns_per_row=10).orderBy("part").collect()
    assert [p["part"] for p in parts] == [0, 1, 2]
    assert "".join(p["prompt"] for p in parts) == "".join(turn("user", i) for i in range(17))
    assert "".join(p["chosen"] for p in parts) == "".join(turn("user", i) for i in range(17, 25))


def test_archives_lie_in_stores_of_any_name():
    for uri, path in (("/a/b", "/a/b"), ("file:/a/b", "/a/b"), ("file:///a/b", "/a/b"), ("dbfs:/a/b", "/dbfs/a/b")):
        assert _filesystem(uri)[1] == path
    assert _filesystem("s3a://bucket/a?region=us-east-1")[1] == "bucket/a"
