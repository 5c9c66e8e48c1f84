"""Main texts of pages: accuracy on invented pages that the trees have not seen, and odd markup."""

from __future__ import annotations

from newsfold.llm.html_nodes import read_page
from newsfold.llm.html_text import article_model, extract_text, features, in_article
from newsfold.llm.training_pages import LABEL, training_page


def test_accuracy_on_unseen_pages():
    right = total = 0
    for seed in range(10**6, 10**6 + 100):
        nodes, _ = read_page(training_page(seed))
        labels: list[int] = []
        for node in nodes:
            mark = node.marks.partition(f"{LABEL}=")[2][:1]
            labels.append(int(mark) if mark else labels[node.parent] if labels else 0)
        chosen = in_article(nodes, article_model().log_odds(features(nodes)))
        right += sum(x.chars for x, label, own in zip(nodes, labels, chosen) if label == own)
        total += sum(x.chars for x in nodes)
    assert right / total > 0.97


def test_blocks_and_odd_markup(spark):
    article = "<article><h1>Big &amp; small</h1><p><b>First\n  line.<br><p>Second <i>li</i>ne of this story, which goes on.</article>"
    page = f"<html><body><nav><ul><li><a href='/a'>Home</a></li></ul></nav>{article}<footer>&copy; x</footer>"
    rows = [(1, "u", page), (2, None, None), (None, "u", ""), (3, "u", "<div>" * 3000 + "<a href='"), (1, "u", page)]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert [r.page_id for r in found] == [1, 2, None, 3, 1]
    assert found[0].text == found[4].text == "Big & small\nFirst line.\nSecond line of this story, which goes on."
    assert found[1].text == found[2].text == ""
