"""Text blocks of pages with drawings in them."""

from __future__ import annotations

from time import perf_counter

import pytest

from ratebook.llm.html_blocks import text_blocks


@pytest.mark.parametrize("drawing", [
    '<svg class="icon"/>', "<svg/>", '<svg><style/><path d="M0 0"/></svg>', "<svg><title>no</title></svg>"])
def test_text_after_a_drawing_is_kept(drawing):
    page = f"<body><article>{drawing}<p>One</p><p>Two {drawing} three</p></article><div/><p>Four</p></body>"
    assert [b.text for b in text_blocks(page)] == ["One", "Two three", "Four"]


@pytest.mark.parametrize("page", ["a <b c " * 150_000, "<a title=' " * 100_000, "<div '>x" * 100_001, "<p>x" + "<div><p>x" * 60_000, "<!-- <" * 100_000])
def test_odd_pages_take_time_in_proportion(page):
    start = perf_counter()
    text_blocks(page)
    assert perf_counter() - start < 10


def test_a_tag_that_never_ends_takes_the_rest():
    assert [b.text for b in text_blocks("<p>One < two</p><p>Three <b four")] == ["One < two", "Three"]
    assert [b.text for b in text_blocks('<p title="x>One</p><p>Two</p>')] == ["One", "Two"]
