"""Operators on web pages, archives and embeddings, on small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from regionstats.llm import archives, embedding_pairs, page_text
from regionstats.session import Workspace


@pytest.mark.parametrize("block_rows", [2048, 20])
def test_near_vectors_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(60):
        base = rng.normal(size=8)
        for k in range(rng.integers(1, 5)):
            rows.append((len(rows), (base * (k + 1) + rng.normal(size=8) * 0.12 * k).tolist(), int(i % 2)))
    rows += [(500 + k, rows[0][1], 0) for k in range(3)] + [(500, rows[0][1], 0)]
    odd = [(600, None, 0), (601, [0.0] * 8, 0), (602, [float("nan")] * 8, 0), (603, [None] * 8, 0), (604, rows[0][1], None),
           (605, [], 0), (606, [1.0, 2.0], 0), (607, [float("inf")] * 8, 0)]
    x = np.array([r[1] for r in rows])
    unit, label = x / np.linalg.norm(x, axis=1)[:, None], np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    least = np.array([r[0] for r in rows])
    for _ in rows:
        least = np.minimum(least, np.where(linked, least, 10_000).min(axis=1))
    want = [(r[0], int(n), int(c)) for r, n, c in zip(rows, linked.sum(axis=1), least, strict=True)] + [(r[0], 0, r[0]) for r in odd]
    table = spark.createDataFrame([(*r, "n") for r in rows + odd], "vec_id long, embedding array<double>, label int, node string")
    got = embedding_pairs.near_vectors(table, block_rows=block_rows).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == sorted(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert embedding_pairs.near_vectors(table.limit(0)).collect() == []


def test_quantisation_bound_holds():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 32))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    q, scale, error = embedding_pairs.quantise(unit)
    off = np.abs(unit @ unit.T - embedding_pairs._products(q, q) * scale[:, None] * scale)
    assert (off <= error[:, None] * (1 + error) + error + 1e-9).all()


PAGE = """<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, a lot of them, and we say so at length.</div>
<article><header><h1>A &amp; B</h1></header><p><b>First   line<br>goes on.<p>Second with <a href=x>a link</a> &copy 2020.</p>
<form>Your name</form><aside>More to read</aside><div id="comments"><p>I disagree with every word of this.</p></div></article>
<footer>Imprint</footer>"""


def test_main_text():
    assert page_text.main_text(PAGE) == "A & B\nFirst line goes on.\nSecond with a link © 2020."
    assert [page_text.main_text(x) for x in (None, "", "<p>", "<", "<a href='x")] == ["", "", "", "<", "<a href='x"]
    assert page_text.main_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize(("long", "short"), [((8, 600), (8, 300)), ((5, 500), (3, 150))])
@pytest.mark.parametrize("group", ["section", "div"])
def test_all_sections_of_an_article_stay(group, long, short):
    parts = [[f"{name}{i} ".ljust(size, "x") for i in range(n)] for name, (n, size) in (("long", long), ("short", short))]
    sections = "".join(f"<{group}><h2>Part</h2>{''.join(f'<p>{t}</p>' for t in part)}</{group}>" for part in parts)
    links = "<ul>" + "<li><a href=/x>Another page</a></li>" * 5 + "</ul>"
    page = f"<body><article><h1>Title</h1>{sections}{links}</article><div>Imprint</div></body>"
    assert page_text.main_text(page).split("\n") == ["Title", "Part", *parts[0], "Part", *parts[1]]


@pytest.mark.parametrize(("long", "short"), [((8, 600), (8, 300)), ((5, 500), (3, 150))])
@pytest.mark.parametrize("group", ["section", "div"])
@pytest.mark.parametrize("page", ["<body><div>{}</div>{}</body>", "<body>{}{}</body>", "<body><div><div>{}</div></div>{}</body>"])
def test_all_sections_stay_without_an_article_element(page, group, long, short):
    parts = [[f"{name}{i} ".ljust(size, "x") for i in range(n)] for name, (n, size) in (("long", long), ("short", short))]
    sections = "".join(f"<{group}><h2>Part</h2>{''.join(f'<p>{t}</p>' for t in part)}</{group}>" for part in parts)
    links = "<div><ul>" + "<li><a href=/x>Another page</a></li>" * 5 + "</ul></div>"
    beside = links + "<div><p>Buy two, get one free!</p></div><div class=ad><p>" + "Buy this. " * 50 + "</p></div><div>Imprint</div>"
    got = page_text.main_text(page.format(f"<h1>Title</h1>{sections}", beside)).split("\n")
    assert got == ["Title", "Part", *parts[0], "Part", *parts[1]]


def test_short_introduction_beside_the_core_stays():
    text = "".join(f"<p>{'A long paragraph of the article. ' * 20}</p>" for _ in range(6))
    page = f"<body><div><h1>Title</h1><p>In short.</p><div>{text}</div><p>By the editors.</p></div><p>Imprint</p></body>"
    got = page_text.main_text(page).split("\n")
    assert got[:2] == ["Title", "In short."] and got[-1] == "By the editors." and len(got) == 9


@pytest.mark.parametrize("wrapper", [
    'div class="overflow-hidden"', 'div style="overflow:hidden"', 'div aria-hidden="false"', 'div class="content-sidebar-wrap"',
    "div class=has-sidebar", 'div id="no-comments"', "form action=/", "div hidden", "section role=dialog"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_parts_around_the_main_text_stay(wrapper, inner):
    page = (f"<body><nav><a href=/>Home</a></nav><{wrapper}><{inner}><p>First paragraph of the text.</p><p>Second one.</p></{inner}>"
            f"<div class=sidebar>More to read</div></{wrapper.split()[0]}><footer>Imprint</footer>")
    assert page_text.main_text(page) == "First paragraph of the text.\nSecond one."


def test_parts_beside_the_main_text_go():
    article = "<article><p>A short text.</p></article>"
    for part in ("div hidden", "div aria-hidden=true", "div role=alert", 'div class="post comments"', "form", "aside"):
        page = f"<body>{article}<{part}><p>{'Longer than the article. ' * 20}</p></{part.split()[0]}>"
        assert page_text.main_text(page) == "A short text."
    teaser = "<div><p>The text of a page without an article.</p></div><div class=related><article>Read this</article></div>"
    assert page_text.main_text(teaser) == "The text of a page without an article."


def test_page_rows_stay(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None)]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.n_chars) for r in got) == [(1, 52), (1, 52), (2, 0)]


def arc(version: str, records: list[tuple[str, str, bytes]]) -> bytes:
    about = f"{version} 0 test\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about + b"\n"
    for url, date, content in records:
        more = "200 - - 0 t.arc " if version == "2" else ""
        out += f"{url} 192.0.2.1 {date} text/html {more}{len(content)}\n".encode() + content + b"\n"
    return out


def test_arc_to_warc_round_trip(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    long, short = "é".encode() * 80, b"short\n\n"
    data = [(7, arc("1", [("http://a.example/x y", "20200131235959", head + long), ("http://b.example", "2020", head + short)])),
            (3, arc("2", [("http://c.example", "odd", head + long), ("http://d.example", "20200101", short)])), (4, b""), (5, None)]
    work = Workspace(spark, "test")
    index = archives.convert(spark.createDataFrame(data, "archive_id long, data binary"), work)
    got = sorted((r.archive_id, r.position, r.payload_bytes, r.record_type, r.refers_to, r.payload_digest)
                 for r in archives.archive_contents(index, work).collect())
    sha = lambda x: hashlib.sha256(x).hexdigest()
    assert got == [(3, 0, 160, "response", None, sha(long)), (3, 1, 7, "response", None, sha(short)),
                   (7, 0, 160, "revisit", 3, sha(long)), (7, 1, 7, "response", None, sha(short))]


def test_arc_lengths_are_checked():
    with pytest.raises(ValueError, match="ends inside"):
        list(archives.parse_arc(arc("1", [("http://a.example", "2020", b"12345")])[:-3]))
    assert archives.timestamp("20200131235959") == "2020-01-31T23:59:59Z"
    assert archives.timestamp("20200131") == "2020-01-31T00:00:00Z"
