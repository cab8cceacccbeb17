"""All pages in these tests are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loanloom.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import frame

FIRST_PARAGRAPH = (
    "The ferry left the harbour at dawn, and for the first hour there was nothing to see but the grey line "
    "of the coast and a few gulls that had followed it out of the bay."
)
SECOND_PARAGRAPH = (
    "Am Mittag erreichte das Schiff die Insel, auf der seit dem Herbst niemand mehr gewesen war, und die "
    "Reisenden trugen das Gepäck über den Strand zu einer Hütte aus Treibholz."
)
READER_COMMENT = (
    "I was on that very boat when I was a child, and I can tell you that it is not at all as calm as the "
    "author would have you believe, so take a coat with you if you go."
)
EXPECTED_LINES = [
    "A crossing",
    "It was cold.",
    FIRST_PARAGRAPH,
    "Nobody spoke.",
    SECOND_PARAGRAPH,
    "Rope",
    "Lamp",
    "They stayed.",
]
BODY_TEMPLATE = (
    f"<p>It was cold.<p>{FIRST_PARAGRAPH}</p><p>Nobody spoke.</p>{{}}"
    f"<p>{SECOND_PARAGRAPH}<ul><li>Rope<li>Lamp</ul><p>They stayed."
)
ARTICLE = "<h1>A crossing</h1>" + BODY_TEMPLATE
MENU = '<ul><li><a href="/">Home</a><li><a href="/sea">Stories of the sea</a></ul>'
ARTICLE_HTML = ARTICLE.format("")
TEASER = (
    f'<article><h3><a href="/2">Another crossing</a></h3><p>{READER_COMMENT}</article>'
)
CARD = "<article><h3>Also read</h3><p>Short teaser.</p></article>"
HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <tr> <div> </div> <b> <br> <![x <!-- < & &#x0; <svg/> a".split()
)

LAYOUTS = {
    "semantic tags": f"""
        <head><title>Site</title><style>p{{}}</style><script>let t = "</p>";</script><body>
        <header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article>{ARTICLE.format('<div class="ad">Buy it</div><aside>More</aside>')}</article>
        <section id="comments"><article><p>{READER_COMMENT}</article></section></main><footer>{READER_COMMENT}</footer>""",
    "a header inside the article": f"""
        <article class="post tag-social has-comments"><header><h1><a href="/1">A crossing</a></h1>
        <p>By a traveller</header>{BODY_TEMPLATE.format("<form><p>Your email<button>Send</button></form>")}
        <div><h3>Related</h3>{MENU}</div><footer>Filed under boats</footer></article><p>{READER_COMMENT}""",
    "named boxes": f"""
        <body class="sidebar-left"><div id="site-header">Site</div><div class="cookieBar">{READER_COMMENT}</div>
        <div class="entry-content">
        {ARTICLE.format('<p hidden>Unseen<p style="display: none">Unseen</p>')}</div>
        <div class="sidebar"><p>{READER_COMMENT}</div>""",
    "a frame named after its sidebar": f"""
        <div class="content-sidebar-wrap"><div class="post">{ARTICLE.format("")}</div>
        <div class="sidebar"><p>{READER_COMMENT}</div></div>""",
    "nameless boxes": f"""
        <div>{MENU}</div>
        <div>This site uses cookies to give you the best of all that it has on offer today.</div>
        <div>{ARTICLE.format("<div>Buy it now</div>")}</div>
        <div>Print</div><div>{"boat sea island " * 20}</div>
        <div><h3>2 comments</h3><div><p>{READER_COMMENT}</div></div><div>© Site</div>""",
    "nameless comments beside the headline's box": f"""
        <div>{MENU}</div><div class="x1">{ARTICLE.format("")}</div>
        <div class="x2"><div><p>{READER_COMMENT}</div><div><p>{READER_COMMENT}</div></div><div>Imprint</div>""",
    "boxes for paragraphs": f"""
        {MENU}<div><h1>{EXPECTED_LINES[0]}</h1><div>{"</div><div>".join(EXPECTED_LINES[1:])}</div></div><div>Imprint</div>""",
    "a headline apart from the text": f"""
        {MENU}<div><h1>A crossing</h1></div><div>{BODY_TEMPLATE.format("<div>Buy it</div>")}</div><div>Print</div>""",
    "a table": f"<table><tr><td>{MENU}<td>{ARTICLE.format('')}<tr><td>Imprint</table>",
    "a form around the page": f"<form><nav>{MENU}</nav><article>{ARTICLE.format('')}</article>Imprint</form>",
    "a form around an unmarked page": f"<form>{MENU}<div>{ARTICLE_HTML}</div><footer>{READER_COMMENT}</footer></form>",
    "a frame named like furniture": f"""
        <div class="wrap sidebar-right"><article>{ARTICLE_HTML}</article><div class="sidebar"><p>{READER_COMMENT}</div>""",
    "an article named like furniture": f'{MENU}<article class="post comments-open">{ARTICLE_HTML}</article>',
    "a header that is never closed": f"<header><nav>{MENU}<article>{ARTICLE_HTML}</article>",
    "comments declared as articles": f"<article>{ARTICLE_HTML}</article><article><h4>Ann</h4><p>{READER_COMMENT}</article>",
    "comments inside the article": f"<article>{ARTICLE_HTML}<section><article><p>{READER_COMMENT}</article></section>",
    "teasers around the article": f"{TEASER}<article>{ARTICLE_HTML}</article>{TEASER}",
    "teasers beside an unmarked article": f"{MENU}<div>{ARTICLE_HTML}</div><div>{TEASER * 5}</div>",
    "a headline before the article": f"<main><h1>A crossing</h1><article>{BODY_TEMPLATE.format('')}</article></main>",
    "an invitation to reply": f"{MENU}<div>{ARTICLE_HTML}<h3>Leave a reply</h3><p>{READER_COMMENT}</div>",
    "comments under the article's title": f"<div>{ARTICLE_HTML}<h3>2 thoughts on “A crossing”</h3><p>{READER_COMMENT}</div>",
    "comments under a loose title": f"{ARTICLE_HTML}<div><div>Comments (1)</div><div><p>{READER_COMMENT}</div></div>",
    "recent comments before the article": f"{MENU}<div><h3>Comments</h3>{MENU}</div><div>{ARTICLE_HTML}</div>",
    "columns of a table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td><p>Buy it now</table>",
    "a lesser headline": f"""
        {MENU}<div><h2>A crossing</h2>{BODY_TEMPLATE.format("")}</div><div><b>Ann</b><p>{READER_COMMENT}</div>""",
    "a card after an unmarked story": f"<div>{ARTICLE_HTML}</div>{CARD}",
    "a card without a heading": f"<article><p>Short teaser.</article><div>{ARTICLE_HTML}</div>",
    "a card beside the main element": f"<main>{ARTICLE_HTML}</main>{CARD}",
    "a card inside the main element": f"<main>{ARTICLE_HTML}{CARD}</main>",
    "a card beside a story without a box": f"{MENU}{ARTICLE_HTML}{CARD}",
    "a main element without the story": f"{MENU}{ARTICLE_HTML}<main><p>Short teaser.</main>",
    "only the headline in the article": f"<article><h1>A crossing</h1></article><div>{BODY_TEMPLATE.format('')}</div>",
    "more comments than article": f"<article>{ARTICLE_HTML}</article>"
    + f"<div><p>{READER_COMMENT}</div>" * 5,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == EXPECTED_LINES


@pytest.mark.parametrize(
    "comments",
    [
        f"<article><p>{READER_COMMENT}</article>" * 5,
        f"<article><p>{READER_COMMENT * 5}</article>",
    ],
    ids=["many", "long"],
)
def test_keeps_article_when_comments_are_longer(comments):
    assert (
        main_text(f"<div>{ARTICLE_HTML}</div>{comments}").split("\n")[
            : len(EXPECTED_LINES)
        ]
        == EXPECTED_LINES
    )


@pytest.mark.parametrize(
    "paragraphs",
    [[FIRST_PARAGRAPH, SECOND_PARAGRAPH], ["渡し船" * 60, "島" * 90]],
    ids=["prose", "other"],
)
def test_prefers_article_without_headline_over_teaser_card(paragraphs):
    assert (
        main_text(f"<div><p>{'<p>'.join(paragraphs)}</div>{CARD}").split("\n")
        == paragraphs
    )


@pytest.mark.parametrize(
    "lead", ["It was cold.", READER_COMMENT], ids=["short", "long"]
)
def test_includes_text_continuing_outside_article_element(lead):
    page = f"<article><h1>A crossing</h1><p>{lead}</article><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
    assert main_text(page).split("\n") == [
        "A crossing",
        lead,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<header><h1>Site</h1><p>{READER_COMMENT}</header><aside><p>{FIRST_PARAGRAPH}</aside>{MENU}"
        )
        == ""
    )


def test_keeps_all_equally_ranked_articles():
    page = f"<article><h2>Out</h2><p>{FIRST_PARAGRAPH}</article><article><h2>Back</h2><p>{SECOND_PARAGRAPH}</article>"
    assert main_text(page).split("\n") == [
        "Out",
        FIRST_PARAGRAPH,
        "Back",
        SECOND_PARAGRAPH,
    ]


def test_classifies_short_block_by_adjacent_blocks():
    assert (
        main_text(
            f"<div>{FIRST_PARAGRAPH}</div><div>Short</div><div>{SECOND_PARAGRAPH}</div>"
        )
        == f"{FIRST_PARAGRAPH}\nShort\n{SECOND_PARAGRAPH}"
    )
    assert (
        main_text(f"<p>{FIRST_PARAGRAPH}</p>{MENU}<p>Short</p>{MENU}")
        == FIRST_PARAGRAPH
    )


def test_normalises_entities_whitespace_and_inline_markup():
    page = "<p> a &amp;amp;\n\t&lt;b&gt;&#233;<!-- c --> <b>d</b>e<br>f <a href=x>g</a><br> <br>h"
    assert main_text(f"<article>{page}</article>") == "a &amp; <b>é de f g\nh"


@pytest.mark.parametrize(
    "damage", ["<a ", '<a b="', "<a b='c ", "<!--", "</", "<![", "<?", "<script>"]
)
def test_unterminated_markup_consumes_rest_of_page(damage):
    assert (
        main_text(f"<article><p>{FIRST_PARAGRAPH}</p>" + damage * 200_000)
        == FIRST_PARAGRAPH
    )


def test_handles_quoted_angle_brackets_and_oversized_numeric_entities():
    page = f"""<P title="a>b" lang='>'>1 < 2<SCRIPT>"<p>"</Script> &#{"0" * 5_000}65;&#{"9" * 5_000};"""
    assert main_text(f"<article>{page}</article>") == "1 < 2 A\ufffd"


def test_keeps_article_without_detected_prose():
    assert (
        main_text(f"<nav>{MENU}</nav><div><h1>Note</h1><p>Closed.</p></div>")
        == "Note\nClosed."
    )
    assert (
        main_text(f"<article><p>{'渡し船' * 60}<p>x<p>x</article>")
        == "渡し船" * 60 + "\nx\nx"
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = main_text("<article>" + "".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_pages(spark):
    deeply_nested_page = "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 5_000
    pages = [None, "", f"<nav>{MENU}", "<p>😀", "<p>😀", deeply_nested_page]
    pages_df = frame(spark, "page_id long, html string", enumerate(pages)).withColumn(
        "text", lit(0)
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df))
    expected = ["", "", "", "😀", "😀", "\n".join([FIRST_PARAGRAPH] * 5_000)]
    assert [
        (row.text, row.n_chars) for row in collect_sorted(result_df, "page_id")
    ] == list(zip(expected, map(len, expected)))
    assert_conflicting_columns_preserved(result_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0
