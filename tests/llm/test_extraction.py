import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import queries
from stationcast.llm.web.extraction import extract_content_blocks, extract_main_text
from tests.support import create_df, collect_sorted_rows

# All pages defined here are synthetic.
LONG_PARAGRAPH = (
    "The river rose in the night, and by the morning it had reached the steps of the old mill. "
    * 3
    + "So it was."
)
MEDIUM_PARAGRAPH = (
    "It was the first time in a decade that the water had come so far into the town."
)
KEYWORDS = "bikes docks helmets lights locks pumps saddles tyres chains pedals bells baskets racks mudguards"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News and more</a></ul>'

CASES = {
    "markup says nothing": (
        f"<div>Site name</div>{LINKS}<h2>Flood</h2><div>{LONG_PARAGRAPH}</div><div>Yes.</div><div>{LONG_PARAGRAPH}</div>"
        f"<div>{MEDIUM_PARAGRAPH}</div><div>Print</div>{LINKS}<div>{MEDIUM_PARAGRAPH}</div><div>{KEYWORDS}</div>",
        ["Flood", LONG_PARAGRAPH, "Yes.", LONG_PARAGRAPH, MEDIUM_PARAGRAPH],
    ),
    "furniture is named": (
        f'<body class="has-sidebar"><div id="cookieNotice">{LONG_PARAGRAPH}</div>'
        f'<div class="post tag-cookies"><p>{LONG_PARAGRAPH}<p>End.</div>'
        f'<section class="user-comments"><article><p>{LONG_PARAGRAPH}</article></section><p>&copy; {MEDIUM_PARAGRAPH}',
        [LONG_PARAGRAPH, "End."],
    ),
    "an article keeps short and odd blocks": (
        f"<header><h1>Site</h1></header><p>{LONG_PARAGRAPH}"
        f"<article><header><h1>Title</h1>By someone</header><p>Hi.<p class=ad>Buy"
        f"<pre>{KEYWORDS}</pre><aside>{LONG_PARAGRAPH}</aside><p>Bye.<h3>More</h3>{LINKS}<form>{LONG_PARAGRAPH}</form></article>",
        [LONG_PARAGRAPH, "Title", "Hi.", KEYWORDS, "Bye."],
    ),
    "a form wraps the page": (
        f"<form><nav>{LONG_PARAGRAPH}</nav><main><p>Only this.</main>{LONG_PARAGRAPH}</form>",
        ["Only this."],
    ),
    "a layout is named like furniture": (
        f'<div class="sidebar-left"><h1>Title</h1><p>{LONG_PARAGRAPH}<div class="sidebar">{LONG_PARAGRAPH}</div></div>',
        ["Title", LONG_PARAGRAPH],
    ),
    "an article inside another is a comment, but one beside it is not": (
        f"<article><p>{LONG_PARAGRAPH}<article><p>{LONG_PARAGRAPH}</article></article><article><p>{MEDIUM_PARAGRAPH}</article>",
        [LONG_PARAGRAPH, MEDIUM_PARAGRAPH],
    ),
    "a teaser has a link for a headline": (
        f"<main><p>{LONG_PARAGRAPH}<article><h3><a href=/next>Next</a></h3><p>{MEDIUM_PARAGRAPH}</article></main>",
        [LONG_PARAGRAPH],
    ),
    "a card does not hide a story in main": (
        f"<main><p>{LONG_PARAGRAPH}</p></main><article><p>Read this next.</p></article>",
        [LONG_PARAGRAPH, "Read this next."],
    ),
    "a card does not hide an unmarked story": (
        f"<div><h1>Title</h1>{LONG_PARAGRAPH}</div><article><p>Read this next.</p></article>",
        ["Title", LONG_PARAGRAPH, "Read this next."],
    ),
    "a card does not hide a story in a form": (
        f"<form><h1>Title</h1><p>{LONG_PARAGRAPH}</form><article><h3><a href=/next>Next</a></h3><p>{MEDIUM_PARAGRAPH}</article>",
        ["Title", LONG_PARAGRAPH],
    ),
    "entries stay however long the longest is": (
        "".join(
            f"<article><header>Noon</header><p>{entry}<footer>Share</footer></article>"
            for entry in (
                "<p>".join([LONG_PARAGRAPH] * 3),
                LONG_PARAGRAPH,
                MEDIUM_PARAGRAPH,
                "Over.",
            )
        ),
        [*[LONG_PARAGRAPH] * 4, MEDIUM_PARAGRAPH, "Over."],
    ),
    "stop words count inside an article": (
        f"<article><p>{LONG_PARAGRAPH}<div>{KEYWORDS}</div></article>",
        [LONG_PARAGRAPH],
    ),
    "an article in an unknown language": (
        f"{LINKS}<article><div>{KEYWORDS}</div></article>",
        [KEYWORDS],
    ),
    "a short text without stop words": (
        f"{LINKS}<h2>Parts</h2><p>{KEYWORDS}<p>Etc.{LINKS}",
        ["Parts", KEYWORDS, "Etc."],
    ),
    "references and white space": (
        "<article><p> a&amp;lt;b &#x41;&eacute;\n\t<b>bo</b>ld<br>on<br> <br>next <a href=x>link</a> in text</article>",
        ["a&lt;b Aé bold on", "next link in text"],
    ),
    "what is not text": (
        '<title>t</title><ARTICLE><p title="a > b">1 < 2<script>"</p><p>no"</script><!-- <p>no --><style>p{}</style>'
        '<button>no</button><span hidden>no</span><i style="display: none">no</i>!<svg/> yes<script>cut off',
        ["1 < 2! yes"],
    ),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{LONG_PARAGRAPH}</footer>", []),
}


@pytest.mark.parametrize(("page", "content"), CASES.values(), ids=CASES)
def test_separates_content_from_boilerplate(page, content):
    assert extract_content_blocks(page) == content


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' \n&",
                "<p",
                "</p",
                "<a href",
                "<article>",
                "<li>",
                "<!--",
                "x",
                LONG_PARAGRAPH,
            ]
        )
    )
)
def test_malformed_html_yields_non_empty_normalized_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_content_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece",
    ["<", "<a b='", "<div>", "</div>", "<!--", "<script>", "<b><li>", "&#1", "1"],
)
def test_extraction_does_not_hang_on_pathological_html(piece):
    assert extract_content_blocks(
        f"<article><p>Kept.</article>&#{piece * 100_000}"
    ) == ["Kept."]


def test_handles_null_empty_large_and_duplicate_pages(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<p>{LONG_PARAGRAPH} \U0001f6b2" * 5000),
        (None, "u", LONG_PARAGRAPH),
        (None, "u", LONG_PARAGRAPH),
    ]
    pages_df = create_df(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    ).selectExpr("*", "1 AS text")
    expected = [
        (None, len(LONG_PARAGRAPH)),
        (None, len(LONG_PARAGRAPH)),
        (1, 0),
        (2, 0),
        (3, 5000 * (len(LONG_PARAGRAPH) + 3) - 1),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "n_chars")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_sorted_rows(
        queries.read_table(spark, data_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.main_texts(spark, data_dir)) == expected
