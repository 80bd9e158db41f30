"""Main text and boilerplate lines of incomplete, deep, wide and repeated pages."""

from __future__ import annotations

import html
import random
import time

import pytest

from storehouse.llm import page_text, site_lines


def texts(pages):
    return page_text._texts(pages)


def matched(a, b):
    """Simple tree matching by plain recursion, to compare with."""
    if a.kind != b.kind:
        return 0
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + matched(x, y))
    return 1 + (a.letters > 0 and a.text == b.text) + best[-1][-1]


def test_alignment_is_as_large_as_by_recursion():
    pick = random.Random(5)

    def block(depth):
        tag = pick.choice(["div", "section", "ul"])
        inner = "".join(block(depth - 1) for _ in range(pick.randint(0, 4))) if depth else pick.choice("xyz")
        return f"<{tag}>{inner}</{tag}>"

    for _ in range(60):
        page, template = page_text.Page(block(4)), page_text.Page(block(4))
        places = {}
        for node in template.nodes:
            node.place = page_text.Place()
            places[id(node.place)] = node
        page_text.align(page, template)
        pairs = [(n, places[id(n.place)]) for n in page.nodes if n.place is not None]
        assert len({id(b) for _, b in pairs}) == len(pairs)
        assert sum(1 + (a.letters > 0 and a.text == b.text) for a, b in pairs) == matched(page.nodes[0], template.nodes[0])


@pytest.mark.parametrize("page, expected", [
    ("<html><head><title>t</title><meta charset=utf-8><body><p>No end of the head {i}", "No end of the head {i}"),
    ("<article><p>Own {i}<p>Prices are in euros.</article>", "Own {i} Prices are in euros."),
    ("<div class=text><p>Own {i}</p><p>Prices are in euros.</p></div><div>We are hiring</div>", "Own {i} Prices are in euros."),
    ("<article><p>Own {i}<p><a href=/r>The full report is here</a></article>", "Own {i} The full report is here"),
    ("<article><p>Own {i}<section class='related-work'>Others {i}</section><div class='related-posts'>More {i}</div>"
     "</article>", "Own {i} Others {i}"),
    ("<article><p title=it's>Don't stop here {i}</p><p title='a > b'>x</article>", "Don't stop here {i} x"),
    ("<!--><p>After an empty comment {i}</p>", "After an empty comment {i}"),
    ("<article>Own {i}<article>A reader's view</article></article>", "Own {i}")])
def test_articles_are_whole(page, expected):
    assert texts([page.format(i=i) for i in range(6)]) == [expected.format(i=i) for i in range(6)]


def test_deep_wide_and_broken_pages_end_in_time():
    start = time.monotonic()
    assert texts(["<div>" * 5000 + f"deep {i}" for i in range(5)]) == [f"deep {i}" for i in range(5)]
    wide = [[f"part {i} {j}" for j in range(5000)] for i in range(3)]
    assert texts(["".join(f"<p>{t}" for t in page) for page in wide]) == [" ".join(page) for page in wide]
    assert texts(["<a" * 200_000, "<b x='" * 100_000, "</div><span>" * 100_000]) == ["", "", ""]
    assert time.monotonic() - start < 30


def test_references_are_decoded(spark):
    lines = ["caf&eacute; &amp;lt; &#233;&#xE9; &#x1F600; &nosuch; & &; &#0; &#55296; &#9999999; a&b; &notin;x", "plain", "", None, "&",
             "&NotEqualTilde;&lt;b&gt;"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    found = [r.d for r in rows.select("i", site_lines.decoded(rows.t).alias("d")).orderBy("i").collect()]
    assert found[1:] == [*lines[1:5], html.unescape(lines[5])]
    assert found[0] == "café &lt; éé \U0001F600 &nosuch; & &; � � � a&b; ∉x"


def test_lines_of_small_and_large_sites(spark):
    rows = [(i, "http://small.example/", f"<p>Menu<p>own {i}") for i in range(3)]
    rows += [(10 + i, "http://large.example/", f"<p>Top<p>text {i}<p>pair {i // 2}") for i in range(400)]
    rows += [(500, "http://two.example/a", "<p>same<p>page"), (501, "http://two.example/b", "<p>same<p>page"),
             (502, "http://two.example/c", None), (503, None, "<p>Menu"), (504, None, "<p>Menu")]
    pages = spark.createDataFrame(rows, "page_id long, url string, share string").repartition(5)
    found = site_lines.without_boilerplate(pages, site_lines.host(pages.url), site_lines.html_lines(pages.share))
    kept = {r.page_id: r.lines.kept for r in found.collect()}
    assert kept == {**{i: [f"own {i}"] for i in range(3)}, **{10 + i: [f"text {i}", f"pair {i // 2}"] for i in range(400)},
                    500: ["same", "page"], 501: ["same", "page"], 502: [], 503: ["Menu"], 504: ["Menu"]}
    assert site_lines.without_boilerplate(pages.limit(0), pages.url, site_lines.html_lines(pages.share)).count() == 0
