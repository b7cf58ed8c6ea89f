"""Main text doesn't depend on whether pages tag or name their parts; all pages are made up for the test."""

from __future__ import annotations

import random

import pytest

from tipscope.llm.main_text import extract_main_text, fit_main_text

PAGES = "page_id long, url string, html string"
PARTS = {
    "tagged": {"menu": ("nav", ""), "ad": ("div", ' class="ad"'), "text": ("article", ""), "end": ("footer", "")},
    "named": {"menu": ("div", ' class="menu"'), "ad": ("div", ' class="ad"'), "text": ("div", ""), "end": ("div", ' class="footer"')},
    "plain": {"menu": ("div", ""), "ad": ("div", ""), "text": ("div", ""), "end": ("div", "")},
}


def _page(kind, seed):
    """A page and its main text."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("aeioubdklmnrst", k=draw.randint(2, 9)))
    sentence = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    part = lambda name, inner: "<{0}{1}>{2}</{0}>".format(*PARTS[kind][name], inner)
    blocks = [sentence(6), *(" ".join(sentence(draw.randint(4, 14)) for _ in range(draw.randint(1, 6))) for _ in range(draw.randint(4, 12)))]
    menu = "<ul>" + "".join(f'<li><a href="/{k}">{word()}</a></li>' for k in range(6)) + "</ul>"
    text = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}</p>" for b in blocks[1:])
    html = part("menu", menu) + part("ad", sentence(9)) + part("text", text) + part("end", f"© {word()}.example.com · {sentence(5)}")
    return f"<html><body>{html}</body></html>", "\n\n".join(blocks)


@pytest.mark.parametrize("learnt_from", PARTS)
def test_parts_are_told_apart_however_they_are_marked(spark, learnt_from):
    table = lambda kind: spark.createDataFrame([(k, "u", _page(kind, k)[0]) for k in range(200)], PAGES)
    trees = fit_main_text(table(learnt_from))
    for kind in PARTS:
        found = {r.page_id: r.text for r in extract_main_text(table(kind), trees).collect()}
        wrong = [k for k in range(200) if found[k] != _page(kind, k)[1]]
        assert len(wrong) <= (4 if kind == "plain" else 0), (kind, wrong)


def test_text_stays_where_nothing_can_be_learnt(spark):
    pages = spark.createDataFrame([(k, "u", f"<div><p>Only text {k}.</p></div>") for k in range(5)], PAGES)
    assert {r.text for r in extract_main_text(pages, fit_main_text(pages)).collect()} == {f"Only text {k}." for k in range(5)}
