"""Drawings and formulas in pages."""

from __future__ import annotations

import pytest

from newsfold.llm.html_nodes import read_page


@pytest.mark.parametrize("icon", ["<svg/>", "<svg class='icon' />", "<math/>", "<svg><path d='M0'/><text>x</text></svg>"])
def test_text_after_an_icon_stays(icon):
    _, texts = read_page(f"<body><header>{icon}</header><article><p>Whole story.</p><svg></svg><p>Its end.</p></article>")
    assert [text for _, text in texts] == ["Whole story.", "Its end."]


def test_formulas_are_text_of_their_block():
    _, texts = read_page("<p>So <math><mi>a</mi><mo>=</mo><mspace/><mn>2</mn><annotation>a=2</annotation></math> holds.</p>")
    assert [text for _, text in texts] == ["So a=2 holds."]


@pytest.mark.parametrize("tag", ["video", "audio", "canvas", "object"])
def test_text_after_an_unclosed_media_element_stays(tag):
    for media in (f"<{tag} src='x'>", f"<{tag}>not shown</{tag}>", f"<{tag}><div>not shown</div><p>nor this"):
        _, texts = read_page(f"<body><div><p>Whole story.</p><div>{media}</div><p>It goes on.</p></div><{tag}></{tag}><p>Its end.</p>")
        assert [text for _, text in texts] == ["Whole story.", "It goes on.", "Its end."]
    assert read_page(f"<{tag}><p>All there is")[1][0][1] == "All there is"
