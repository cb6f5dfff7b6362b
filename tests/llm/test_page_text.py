"""Page texts on markup that is odd, broken or shared by copies."""

from __future__ import annotations

import time

from curbside.llm import page_text

SCHEMA = "page_id long, url string, html string, host string, page string, template string"


def texts(spark, pages):
    # All pages are made up for the tests.
    rows = [(i, f"http://a.example/{i}" if url is None else url, html, "x", "y", "z") for i, (url, html) in enumerate(pages)]
    return {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><nav>Menu</nav><p>One plain story.</p></body>"
    assert set(texts(spark, [(None, page)] * 5).values()) == {"One plain story."}
    assert texts(spark, []) == {}


def test_names_inside_an_article(spark):
    got = texts(spark, [
        ("b", "<article><div class='side-by-side'>a</div><h2 class=section-header>b</h2><div class='side'>c</div><p class=share>d</article>"),
        ("c", "<div class='page-header'>a</div><div>b</div>"),
    ])
    assert got == {0: "a\nb", 1: "b"}


def test_broken_endings():
    def found(html):
        return [text for text, *_ in page_text.blocks(html)]

    assert found("<p>a</p>b < c") == ["a", "b < c"]
    assert found("<p>a<!-- b > c") == found("<p>a<!-- b") == found("<p>a<script>b > c") == ["a"]
    assert found("<p>a<!-- b -->c") == found("<p>a<script>b</script >c") == ["ac"]
    assert found("plain") == ["plain"]
    assert found("") == []
    assert found("<p title='x>y'>a<p title=\"it's\">b<p title=it's>c") == ["a", "b", "c"]


def test_unclosed_tags_take_linear_time():
    start = time.monotonic()
    for html in ("<a" * 500_000, "<a '" * 250_000 + ">", "<script" * 150_000, "<p>" + "<a \"" * 250_001 + "\">\""):
        list(page_text.blocks(html))
    assert time.monotonic() - start < 20


def test_template_inside_articles(spark):
    def page(i):
        return f"<article><p>Story {i} tells of {'one thing ' * i}.<div>Read more stories</div><p>It ends {i} days later.</article>"

    got = texts(spark, [(None, page(i)) for i in range(2, 7)])
    assert got[0] == "Story 2 tells of one thing one thing .\nIt ends 2 days later."
    assert not any("Read more" in text for text in got.values())
    # Copies that differ in one line are no template with other content.
    near = [(None, f"<article><h1>{i}</h1><p>The same long story.<p>And its end.</article>") for i in range(5)]
    assert texts(spark, near)[3] == "3\nThe same long story.\nAnd its end."


def test_classes_nest_and_keep_their_order():
    classes = {1: 7, 2: 7, 3: 8, 4: 8}
    assert page_text.class_orders([1, 3, 9, 4, 3, 4, 2], classes) == {7: (1, 2), 8: (3, 4)}
    assert page_text.class_orders([1, 3, 2, 4], classes) == {7: (1, 2), 8: None}
    assert page_text.class_orders([1, 2, 2, 1, 3, 4], classes) == {7: None, 8: (3, 4)}
