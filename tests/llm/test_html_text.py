"""Test main text extraction on synthetic HTML pages with various layouts."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rivalgauge.llm.html_text import extract_main_text, main_text
from rivalgauge.llm.jobs import page_texts
from rivalgauge.sources.tables import local_table
from tests.llm.corpus import with_clashing_columns

ONE = "The river rose overnight, flooding the lower fields, and the mill had to stop its wheel."
SECOND_PARAGRAPH = "By noon, with help from three villages, the bank was mended and the water began to fall."
COMMENT_TEXT = (
    "I was there, and honestly, it was far worse, as anyone, really, will tell you. "
)
LINKS = "".join(
    f'<li><a href="/{n}">Another story worth reading, number {n}</a>' for n in range(6)
)
BODY = f"<h1>Flood</h1><p>{ONE}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood {ONE} Short. {SECOND_PARAGRAPH}"
H2_BODY = BODY.replace("h1", "h2")
TEASER = '<article><h3><a href="/x">Drought</a></h3><p>What happened a year ago.</p></article>'
COMMENTS_HTML = f"<div><span>Ann</span><p>{COMMENT_TEXT}</p></div>" * 4

LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h1>Site</h1></header><nav>{LINKS}</nav>
        <main><article>{BODY}</article><aside><p>{COMMENT_TEXT * 5}</aside></main>
        <footer>End</footer>""",
    "named boxes": f"""<div id="topMenu">{LINKS}</div><div class="cookie-notice">{COMMENT_TEXT}</div>
        <div class="post-body">{BODY}</div><div class="comments"><p>{COMMENT_TEXT * 30}</p></div>""",
    "unnamed boxes": f"""<div class="a"><ul>{LINKS}</ul></div><div class="b">{BODY}</div>
        <div class="c">{COMMENTS_HTML}</div>
        <div class="d">All rights reserved, now and for ever.</div>""",
    "unnamed thread": f"""<div><h1>Flood</h1><div><p>{ONE}<p>Short.<p>{SECOND_PARAGRAPH}</div>
        <div>{f'<div><a href="/ann">Ann</a> 2 days ago<p>{COMMENT_TEXT * 3}</div>' * 30}</div>""",
    "furniture inside": f"""<article><header><h1>Flood</h1><p>By Ann</p></header><p>{ONE}
        <div class="ad">Buy</div><p>Short.<script>x = "</p>"</script><form><p>Sign up</p></form>
        <p>{SECOND_PARAGRAPH}<span hidden>unseen</span><ul>{LINKS}</ul><footer>Tags</footer>
        <section><h2>4 Comments</h2>{COMMENTS_HTML}</section></article>""",
    "comments as articles": f"""<article>{BODY}</article>
        <section id="comments"><article><p>{COMMENT_TEXT * 20}</p></article></section>""",
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>All rights reserved</table>",
    "page in a form": f'<form><div class="has-sidebar"><nav>{LINKS}</nav>{BODY}</div></form>',
    "split in siblings": f"""<div><h1>Flood</h1><div class="part"><p>{ONE}</p><p>Short.</p></div>
        <div class="promo">{COMMENT_TEXT}</div><div class="part"><p>{SECOND_PARAGRAPH}</p></div></div><p>{LINKS}""",
    "unclosed tags": f"<article><h1>Flood</h1><p><b>{ONE}<br>Short.</i></div><p>{SECOND_PARAGRAPH}",
    "form without a headline": f'<form><ul>{LINKS}</ul><div id="content">{H2_BODY}</div></form>',
    "wrapper named after its sidebar": f"""<div class="layout-sidebar">
        <div class="sidebar"><p>{COMMENT_TEXT * 9}</div><article>{H2_BODY}</article></div>""",
    "inline intrusions": f"""<x-box class="cookie"><p>{COMMENT_TEXT}</p></x-box>{BODY}
        <ins class="ad">Buy</ins><span class="advert">Buy more</span>""",
    "names run together": f"""<div id="maincontent">{BODY}</div>
        <div id="rightsidebar">{f"<p>{COMMENT_TEXT * 3}" * 2}</div>
        <div class="usercomments">{f"<p>{COMMENT_TEXT * 3}" * 2}</div>""",
    "teasers as articles": f'<div class="a">{H2_BODY}</div><div>{TEASER * 2}</div>',
    "thread without a box": f"<div>{BODY}<h3>2 Comments</h3><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>",
    "thread under a bare heading": f"<div>{BODY}<h3>Comments</h3>{COMMENTS_HTML}</div>",
    "threads in other languages": f"""<div>{BODY}<div id="commentaires"><p>{COMMENT_TEXT}</div>
        <h3>3 Kommentare</h3><p>{COMMENT_TEXT}<h4>Ann</h4><p>{COMMENT_TEXT}</div>""",
    "nested articles": f"<article>{BODY}{f'<article><p>{COMMENT_TEXT * 9}</article>' * 3}</article>",
    "resumed after an advert": f"""<div><div><h1>Flood</h1><p>{ONE}<p>Short.</div>
        <div class="ad">Buy</div><div><p>{SECOND_PARAGRAPH}</p></div><div>{COMMENT_TEXT} Truly so.</div></div>""",
    "named site titles": f"""<div id="logo"><h1>Site</h1></div><h1 class="site-title">Site</h1>
        <div class="post">{H2_BODY}</div>""",
    "adverts of many names": f"""<article>{BODY}<div class="advertising">{COMMENT_TEXT}</div>
        <div id="adslot1">Buy</div><div data-ad-slot="3">Buy</div><p>Sponsored: buy</article>""",
    "labels for machines": f"""<article>{BODY}<div aria-label="Advertisement">Buy</div>
        <div itemtype="https://schema.org/Comment">{COMMENT_TEXT}</div><p role="Navigation">Up""",
    "wrapper that starts with an advert": f"<div><div>Advertisement</div>{H2_BODY}</div>",
    "menus in lines and tables": f"""<div><table><tr><td><a href="/">Home</a></table>{BODY}
        <p><a href="/a">About</a> | <a href="/c"><b>Con</b>tact</a></p></div>""",
    "class that tells a state": f'<article class="post comments-open">{H2_BODY}</article>',
    "post in a widget": f"""<div class="widget Blog">{BODY.replace("h1", "h3")}</div>
        <div class="widget Links"><ul>{LINKS}</ul></div><div>All rights are reserved here.</div>""",
    "name of a series": f'<article class="post newsletter-post">{H2_BODY}</article>',
    "page builder": "<article>"
    + re.sub(
        "<(h1|p)>.*?</\\1>", r'<div class="builder-widget-container">\g<0></div>', BODY
    ),
    "body with a script's hook": f"""<article><h1>Flood</h1>
        <div class="article-body js-share-selection"><p>{ONE}<p>Short.<p>{SECOND_PARAGRAPH}</div></article>""",
    "lead in the header": f"""<article><header><h1>Flood</h1><p>By Ann Miller, on 3 May 2024</p>
        <p>{ONE}</p></header><p>Short.<p>{SECOND_PARAGRAPH}</article>""",
    "headline in a named header": f"""<div class="site-header"><h1>Site</h1></div><div>
        <div class="post-header"><h1>Flood</h1><p>By Ann</p></div>
        <div class="post-body"><p>{ONE}<p>Short.<p>{SECOND_PARAGRAPH}</div></div>""",
    "thread that cites the headline": f"""<article>{BODY}<section class="feedback">
        <h2>3 thoughts on “Flood”</h2>{f"<p>{COMMENT_TEXT}" * 3}</section></article>""",
    "doubted boxes without prose": f"""<article><h1>Flood</h1><p>{ONE}
        <div class="share-buttons">Tell a friend</div><div class="ad-box">Buy it now, today.</div>
        <p>Short.<p>{SECOND_PARAGRAPH}<div class="comment-area">{f"<p>{COMMENT_TEXT}" * 40}</div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_timestamped_sections_are_not_treated_as_comments():
    sections = f"<div><p>10:15</p><p>{ONE}</p></div>" * 2
    expected = f"Flood 10:15 {ONE} 10:15 {ONE}"
    assert main_text(f"<article><h1>Flood</h1>{sections}</article>") == expected


@pytest.mark.parametrize(
    "part",
    [
        f'<section id="discussion"><h2>Discussion</h2><p>{SECOND_PARAGRAPH}</p></section>',
        f'<div id="side-effects"><p>{SECOND_PARAGRAPH}</p></div>',
        f'<div class="cookie-recipe"><p>{SECOND_PARAGRAPH}</p><p>Add <span class="cookie-name">it</span></div>',
        f"<section><h2>Responses</h2><p>{SECOND_PARAGRAPH}</p></section>",
        f"<ol><li><p>1998</p><p>{ONE}</p><li><p>3 May 2001</p><p>{SECOND_PARAGRAPH}</p></ol>",
        f'<div class="menu-planning"><p>{ONE}<p>{SECOND_PARAGRAPH}</div><p>{ONE}</p>',
        f'<section id="ad-hoc-repairs"><h2>Ad hoc repairs</h2><p>{SECOND_PARAGRAPH}</p></section>',
    ],
)
def test_keeps_prose_despite_boilerplate_keywords_in_attributes_or_headings(part):
    words = re.sub("<[^>]*>", " ", part).split()
    assert main_text(f"<article>{BODY}{part}</article>") == " ".join([ARTICLE, *words])


def reference_box_selection(containers):
    """The numbers of the boxes to keep, for unnamed boxes of `(text, is_link)` under the body."""

    def link_density(paragraphs):
        lengths = [(len(text), is_link) for text, is_link in paragraphs]
        return sum(size * is_link for size, is_link in lengths) / sum(
            size for size, _ in lengths
        )

    raw_scores = [
        sum(1 + t.count(",") + min(len(t) / 100, 3) for t, _ in container)
        for container in containers
    ]
    scores = [
        raw_score * (1 - link_density(container))
        for raw_score, container in zip(raw_scores, containers)
    ]
    if sum(raw_scores) / 2 * (1 - link_density(sum(containers, []))) > max(scores):
        return [
            i
            for i, container in enumerate(containers)
            if link_density(container) <= 0.5
        ]
    best = scores.index(max(scores))
    return [
        i
        for i, container in enumerate(containers)
        if i == best
        or (
            link_density(container) <= 0.25
            and raw_scores[i] >= max(10, raw_scores[best] / 5)
        )
    ]


def test_scoring_matches_reference_without_id_or_class_hints():
    rng = random.Random(0)

    def make_paragraph():
        words = rng.choices(
            ["river", "mill,", "overnight"], [9, 1, 9], k=rng.randint(12, 70)
        )
        return " ".join(words), rng.random() < 0.2

    for _ in range(300):
        containers = [
            [make_paragraph() for _ in range(rng.randint(2, 6))] for _ in range(3)
        ]
        fragments = (
            "".join(f"<p>{'<a href=x>' * is_link}{t}</p>" for t, is_link in container)
            for container in containers
        )
        expected = " ".join(
            text
            for i in reference_box_selection(containers)
            for text, _ in containers[i]
        )
        assert main_text("".join(map("<div>{}</div>".format, fragments))) == expected


def test_tied_scores_select_first_container():
    page = f"<div class='story'><p>{ONE}</div><div class='entry'><p>{ONE[::-1]}</div>"
    assert main_text(page) == ONE


def test_keeps_nested_articles_when_they_are_the_only_content():
    entries = (
        f"<article><p>{ONE}</p></article><article><p>{SECOND_PARAGRAPH}</p></article>"
    )
    assert (
        main_text(f"<article><h1>Flood</h1>{entries}</article>")
        == f"Flood {ONE} {SECOND_PARAGRAPH}"
    )


def test_comment_thread_ends_at_next_heading_of_same_level():
    page = f"<article>{BODY}<h2>Comments</h2><p>{COMMENT_TEXT}<h2>Later</h2><p>{SECOND_PARAGRAPH}</article>"
    assert main_text(page) == f"{ARTICLE} Later {SECOND_PARAGRAPH}"


def test_labelled_figures_and_linked_sentences_are_not_boilerplate():
    page = f"""<article>{BODY}<figure aria-label="Market share">Half</figure>
        <p><a href="/a">The miller</a> and <a href="/b">the mayor</a></p></article>"""
    assert main_text(page) == f"{ARTICLE} Half The miller and the mayor"


def test_heading_anchors_and_table_headers_are_not_boilerplate():
    page = f"""<article>{BODY}<h2 id="social-effects">Social effects</h2>
        <section id="market-share"><h2>Market share</h2>
        <table><tr class="header"><th>Mill<tr><td>Half</table></section>
        <section id="newsletter"><h2>Newsletter</h2><p>Sign up</p></section></article>"""
    assert main_text(page) == f"{ARTICLE} Social effects Market share Mill Half"


def test_keeps_sections_enclosing_a_long_subsection():
    page = f"""<div><h1>Flood</h1><p>{ONE}</p>
        <section><h2>Day</h2><section><h3>Noon</h3>{f"<p>{SECOND_PARAGRAPH}" * 90}</section></section></div>"""
    assert main_text(page) == " ".join(
        ["Flood", ONE, "Day", "Noon", *[SECOND_PARAGRAPH] * 90]
    )


def test_prose_outscores_longer_container_of_links():
    links_html = f'<p><a href="/">{COMMENT_TEXT * 2}</a></p>' * 5
    assert (
        main_text(f"<div>{links_html}</div><div><p>{ONE}<p>{SECOND_PARAGRAPH}</div>")
        == f"{ONE} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b &lt;i&gt; &#233;&#x1F600; &copy</p>", "a &amp; b <i> é😀 ©"),
        (
            "<p>  un<b>bro</b>ken \n\t words<!-- no --> </p><p>next</p>",
            "unbroken words next",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        (
            '<article><p><a href="/">All of it a link</a></p></article>',
            "All of it a link",
        ),
        ("no markup at all", "no markup at all"),
        ('<p>1 < 2, and then it is cut <a href="/of', "1 < 2, and then it is cut"),
        (f"<nav>{LINKS}</nav><footer>{COMMENT_TEXT}</footer>", ""),
        (f'<div class="comments"><article><p>{COMMENT_TEXT}</p></article></div>', ""),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert main_text(page) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<p>{ONE}" * 20_000) == " ".join([ONE] * 20_000)
    assert main_text("<div><b>" * 20_000 + BODY) == ARTICLE
    assert (
        main_text(BODY + "<a " * 100_000)
        == main_text(BODY + "<!-- " * 100_000)
        == ARTICLE
    )


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", "".join(LAYOUTS.values())) + ["x", "<!["]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_result_per_edge_case_row(spark):
    page = {"page_id": 1, "url": "u", "html": "<p>é😀</p>"}
    pages_df = local_table(
        spark, [page, page, {}, {"html": ""}], "page_id long, url string, html string"
    )
    pages_df = with_clashing_columns(pages_df, "text", "n_chars")
    expected = [(1, "u", "é😀", 2)] * 2 + [(None, None, "", 0)] * 2
    assert extract_main_text(pages_df).collect() == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_sample_page_text_matches_article_element(spark, sample):
    def extract_article_text(page):
        article_html = page[page.index("<article>") : page.index("</article>")]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = spark.read.parquet(str(sample / "pages.parquet")).collect()
    texts = {row.page_id: row.text for row in page_texts(spark, sample).collect()}
    assert texts == {page.page_id: extract_article_text(page.html) for page in pages}
