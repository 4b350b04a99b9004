"""Operators on web pages: archives and main text."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib

from starloom.llm import html_text, warc
from starloom.session import Scratch

SCHEMA = "page_id bigint, url string, html string, host string, text string"


def pages(spark, texts, host="a.example"):
    return spark.createDataFrame([(i, f"https://{host}/{i}" if i else None, t, "h", "t") for i, t in enumerate(texts)], SCHEMA)


def archive(spark, texts):
    uri = f"file://{Scratch(spark, 'test').path('warc').removeprefix('file:')}"
    names = [r.archive for r in warc.write_archives(warc.mark_revisits(pages(spark, texts)).coalesce(1), uri).collect()]
    return names, lambda: warc.read_archives(spark.createDataFrame([(n,) for n in names], "archive string")).collect()


def test_archives_round_trip_with_revisits(spark):
    texts = [None, "", "short", "short", "é" * 80, "é" * 80, "é" * 80, "x\r\n\r\nWARC/1.1\r\n" * 20]
    _, read = archive(spark, texts)
    rows = {r.page_id: r for r in read()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 4) if i in (5, 6) else ("response", None))
        assert rows[i].payload is None if i in (5, 6) else bytes(rows[i].payload) == payload


def test_records_have_the_headers_that_every_archive_needs(spark):
    [name], _ = archive(spark, ["a" * 200, "a" * 200, None])
    with gzip.open(name.removeprefix("file://")) as file:
        records = file.read().decode().split("WARC/1.1\r\n")[1:]
    heads = [dict(line.split(": ", 1) for line in r.split("\r\n\r\n")[0].split("\r\n")) for r in records]
    assert len(heads) == 3
    for head in heads:
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= head.keys()
        assert dt.datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
        assert ("WARC-Profile" in head) == ("WARC-Refers-To" in head) == (head["WARC-Type"] == "revisit")
    assert sum(head["WARC-Type"] == "revisit" for head in heads) == 1


def test_no_pages_make_no_archives(spark):
    none = pages(spark, ["x"]).where("false")
    assert warc.write_archives(warc.mark_revisits(none), "file:///none").collect() == []


def test_reader_passes_over_damage(spark):
    # The archive is corrupted on purpose in the middle of one record.
    texts = [f"page {i} " * 50 for i in range(6)]
    [name], read = archive(spark, texts)
    path = name.removeprefix("file://")
    with open(path, "rb") as file:
        data = bytearray(file.read())
    starts = [i for i in range(len(data)) if data[i : i + 3] == b"\x1f\x8b\x08"]
    at = starts[2] + 40
    data[at : at + 20] = b"\xff" * 20
    with open(path, "wb") as file:
        file.write(data)
    rows = read()
    assert gzip.decompress(bytes(data[starts[5] :]))
    assert len([r for r in rows if r.record_type == "response"]) == 5
    [gap] = [r for r in rows if r.record_type == "gap"]
    assert (gap.gap_start, gap.gap_bytes) == (starts[2], starts[3] - starts[2])


def test_main_text_without_the_template(spark):
    def page(i, body):
        return (
            f"<html><head><title>t{i}</title><script>var a='<p>';</script></head><body><nav><ul><li>Home</li></ul></nav>"
            f"<div class='ad'>Buy {i}</div><article><h1>Title {i}</h1>{body}</article><footer>Imprint</footer></body></html>"
        )

    bodies = [f"<p>First &amp; {i}\n  line</p><p>Second <b>bo</b>ld</p>" for i in range(12)]
    found = html_text.extract_text(pages(spark, [None, "", *map(page, range(12), bodies)])).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[0] == texts[1] == ""
    assert all(texts[i + 2] == f"Title {i}\nFirst & {i} line\nSecond bold" for i in range(12))
    assert html_text.extract_text(pages(spark, ["x"]).where("false")).count() == 0


def test_every_layout_of_a_host_is_read(spark):
    def page(i):
        wrapped = f"<article id='slug-{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}'><p>Text {i}</p></article>"
        wrapped = f"<main><p>Text {i}</p></main>" if i == 50 else f"<section>{wrapped}</section>" if i == 51 else wrapped
        return f"<html><body><nav>Home</nav><div>Offer</div>{wrapped}</body></html>"

    found = html_text.extract_text(pages(spark, [page(i) for i in range(60)])).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(60)}


def test_pages_without_articles_lose_only_shared_texts_and_links(spark):
    def page(i):
        links = "<p><a href='/'>Other pages</a></p>" if i % 2 else ""
        return f"<html><body><div><p>First {i}</p><img><p>Second {i}</p>{links}<h2>Part {i}</h2><p>Read more</p></div></body></html>"

    found = html_text.extract_text(pages(spark, [page(i) for i in range(12)])).collect()
    assert {r.page_id: r.text for r in found if r.page_id} == {i: f"First {i}\nSecond {i}\nPart {i}" for i in range(1, 12)}


def test_names_on_outer_parts_remove_no_main_text(spark):
    inner = "<nav>Home</nav>{}<section class='comments'><article class='comment'><p>A reader's long remark about everything</p></article></section>"
    bodies = [
        "<body class='post has-sidebar'>" + inner.format("<article><header><h1>Title</h1></header><p>Text</p></article>"),
        "<body>" + inner.format("<article class='post comments-open'><h1>Title</h1><p>Text<button>Buy</button></p></article>"),
        "<body><div class='with-sidebar'>" + inner.format("<article><h1>Title</h1><p>Text</p><div class='share'>Share</div></article>") + "</div>",
        "<body class='has-sidebar'>" + inner.format("<div><h1>Title</h1><p>Text</p></div>"),
    ]
    assert [html_text.main_text(f"<html>{b}</body></html>") for b in bodies] == ["Title\nText"] * 4
    assert html_text.main_text("<body><div class='sidebar'>Only this</div>") == "Only this"


def test_repeated_pages_keep_their_text_and_the_wrapper_tells_the_template(spark):
    same = "<html><body><div><p>One page</p><p>three times</p></div></body></html>"
    found = html_text.extract_text(pages(spark, [same] * 3)).collect()
    assert {r.text for r in found} == {"One page\nthree times"}
    different = [f"<html><body><div><p>Text {i}</p><h2>Part</h2><p>All rights reserved</p></div></body></html>" for i in range(5)]
    template = html_text.template_texts(different)
    assert template == {("/page/html/body/div/h2", "Part"), ("/page/html/body/div/p", "All rights reserved")}
    assert html_text.main_text(different[0], template) == "Text 0"
    assert html_text.main_text(different[0]) == "Text 0\nPart\nAll rights reserved"


def test_the_template_is_counted_on_all_pages_of_a_host(spark):
    # Of 400 pages exactly the share that makes a template has the first note, one page less the second.
    limit = int(400 * html_text.TEMPLATE_SHARE)
    notes = [("A note in the margin that is longer than a text which is compared as it is", limit), ("Other note", limit - 1)]
    texts = [f"<html><body><div><h1>Title {i}</h1>{''.join(f'<h3>{t}</h3>' for t, n in notes if i < n)}<p>Text {i}</p></div></body></html>" for i in range(400)]
    found = {r.page_id: r.text for r in html_text.extract_text(pages(spark, [None, *texts, texts[0]])).collect() if r.page_id}
    for i in range(400):
        assert found[i + 1] == "\n".join([f"Title {i}", *["Other note"][: i < limit - 1], f"Text {i}"])
    assert found[401] == found[1]
