"""Pages whose blocks all lie side by side."""

from __future__ import annotations

from newsfold.llm.html_nodes import read_page
from newsfold.llm.html_text import features


def test_blocks_differ_by_place_however_many():
    for n in (10, 200):
        nodes, _ = read_page("<body>" + "<p>Same words.</p>" * n)
        rows = features(nodes)[-n:]
        assert len({tuple(row) for row in rows}) == n
