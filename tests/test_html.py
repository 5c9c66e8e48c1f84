"""The tolerant HTML tree: anchors, base URLs, tab strips and coverage groups."""

from __future__ import annotations

from newsfold.functions import html as H

# Page markup below is made up for the tests.


def _anchors(doc, url="https://news.example/page"):
    tree = H.parse(doc)
    return H.anchors(tree, H.document_base(tree, url))


def test_relative_links_resolve_against_base_element():
    doc = '<html><head><base href="https://news.example/"></head><body><a href="./stories/A1?x=1">One</a></body></html>'
    assert _anchors(doc, "https://news.example/topics/T") == [("https://news.example/stories/A1?x=1", "One", None)]


def test_base_without_element_is_the_page_url():
    assert _anchors('<a href="b">x</a>', "https://h.example/dir/a") == [("https://h.example/dir/b", "x", None)]


def test_empty_href_gives_base_without_fragment_and_missing_href_gives_none():
    got = _anchors('<a href="">e</a><a>n</a>', "https://h.example/p#frag")
    assert got == [("https://h.example/p", "e", None), (None, "n", None)]


def test_text_is_stripped_and_references_decoded():
    got = _anchors('<a href="/x" rel="nofollow noopener">\n Caf&eacute; &amp; bar\t</a>')
    assert got == [("https://news.example/x", "Café & bar", "nofollow noopener")]


def test_bare_ampersand_and_unclosed_anchor():
    got = _anchors('<p>a & b <a href="/1">first<a href="/2">second</a></p>')
    assert [t for _, t, _ in got] == ["first", "second"]


def test_comments_scripts_and_cut_off_tags_do_not_count():
    doc = '<!-- <a href="/c">c</a> --><script>var s = "<a href=/s>s</a>";</script><a href="/ok">ok</a><a href="/cut'
    assert [h for h, _, _ in _anchors(doc)] == ["https://news.example/ok"]


def test_upper_case_tag_names():
    assert [t for _, t, _ in _anchors('<A HREF="/u">Up</A>')] == ["Up"]


def test_hub_tabs_keep_blank_and_repeated_names():
    doc = '<div data-scrollbar="true"><div> World </div><div>\n</div><div>Sport</div><div>World</div><span>x</span></div>'
    assert H.hub_tabs(H.parse(doc)) == ["World", "", "Sport", "World"]
    assert H.hub_tabs(H.parse("<div>no strip</div>")) is None


STORY = """
<main>
  <div data-n-ham>
    <div>
      <div data-n-ham><div data-n-ham>Top coverage</div>
        <article><a href="/articles/1">1</a><div><a href="/articles/2">2</a></div></article>
        <a href="/articles/outside">not in an article</a>
      </div>
      <div data-n-ham><span>no title div</span><article><a href="/articles/9">9</a></article></div>
    </div>
    <div data-n-ham> All coverage </div>
    <article><a href="/articles/3">3</a><span><a href="/articles/deep">deep</a></span></article>
    <div data-n-ham><div data-n-ham> </div><article><a href="/articles/4">4</a></article></div>
  </div>
</main>
"""


def test_coverage_candidates_order_titles_and_all_coverage():
    tree = H.parse(STORY)
    got = H.coverage_candidates(tree, "https://news.example/")
    assert got == [
        ("Top coverage", ["https://news.example/articles/1", "https://news.example/articles/2"]),
        ("All coverage", ["https://news.example/articles/3"]),
        ("", ["https://news.example/articles/4"]),
    ]
