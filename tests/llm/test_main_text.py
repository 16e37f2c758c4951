"""Tests for HTML block classification and boilerplate removal on handwritten pages."""

import pytest

from cupel.llm.html_blocks import split_blocks
from cupel.llm.main_text import default_rules, extract_main_text, extract_page_text
from tests.support import make_df

PROSE = (
    "It was the first of the long days in which they had to walk to the river and back. "
    * 3
)
PROSE = PROSE.strip()
OTHER_PROSE = PROSE.replace("river", "market")
KEYWORDS = "cheap flights hotels deals casino bonus jackpot discount coupons insurance loans credit"
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"


@pytest.fixture(scope="module")
def rules(spark):
    return default_rules()


PAGES = {
    "short blocks between good ones are good": (
        f"{MENU}<div><p>{PROSE}<p>Why?<p>{OTHER_PROSE}</div>{MENU}",
        [PROSE, "Why?", OTHER_PROSE],
    ),
    "short blocks between bad ones are bad": (
        f"{MENU}<p>Welcome!</p><p>{KEYWORDS}</p><div><p>{PROSE}</div>",
        [PROSE],
    ),
    "short blocks at an edge follow the nearer neighbour": (
        f"<div>{MENU}<p>Log in</div><div><h2>Title</h2><p>{PROSE}<p>The end.</div>"
        f"<div><p>See also</p>{MENU}</div><div>© 2025</div>",
        ["Title", PROSE, "The end."],
    ),
    "an unmarked last line outside the text's box is bad": (
        f"<div><p>{PROSE}<p>The end.</div><div>© 2025</div>",
        [PROSE, "The end."],
    ),
    "marked furniture goes even if it reads like prose": (
        f"<header><h1>Site</h1></header><div id=cookieNotice>{OTHER_PROSE}</div><div><p>{PROSE}</div>"
        f"<div class='user-comments'><article>{OTHER_PROSE}</article></div><aside>{OTHER_PROSE}</aside>"
        f"<form><label>{OTHER_PROSE}</label></form><div role=contentinfo>{OTHER_PROSE}</div>",
        [PROSE],
    ),
    "an article keeps its odd blocks and loses its furniture": (
        f"<p>{OTHER_PROSE}</p><article><header><h1><a href=/>Title</a></h1><p>By someone</header>"
        f"<p>One.<div class=ad>Buy!</div><p>{KEYWORDS}<div><p>Read on</p>{MENU}</div><p>Two."
        f"<p><a href=/>Next page</a></article><article><h2>Teaser</h2></article>",
        ["Title", "One.", KEYWORDS, "Two."],
    ),
    "unmarked prose outside the headline's box goes": (
        f"{MENU}<div><div><h1>Title</h1></div><p>{PROSE}<p>{KEYWORDS}<p>{PROSE}</div>"
        f"<div><div><b>A reader</b><p>{OTHER_PROSE}</div></div>",
        ["Title", PROSE, KEYWORDS, PROSE],
    ),
    "nested articles, advert labels and all below a comments heading go": (
        f"<div class=sidebar-left><article><h1>Title</h1><p>{PROSE}<p>Advertisement<p>{PROSE}"
        f"<article>First!</article><h2>Comments (2)</h2><p>{OTHER_PROSE}</article></div>",
        ["Title", PROSE, PROSE],
    ),
    "a language without known stop words": (
        f"{MENU}<p>{'月が出た。' * 40}",
        ["月が出た。" * 40],
    ),
    "a page with nothing but short text": ("<p>Hello<p>again", ["Hello", "again"]),
    "wrappers around the whole page are not furniture": (
        f"<form><div class='layout-sidebar'><h1>Title</h1><p>{PROSE}</p>"
        "<div class=sidebar>More</div></div></form>",
        ["Title", PROSE],
    ),
    "references, white space and unseen parts": (
        "<!DOCTYPE html><title>T</title><script>let a = '</p><p>x'</script><main><!-- <p>x -->"
        "<P title='a > b'> a &amp;lt; <b>b</b>old\n\t&#233;&nbsp;1 < 2<br>c<br> <br>d"
        "<span hidden>x</span><button>x</button><style>p {}</style><p style='display: none'>x",
        ["a &lt; bold é 1 < 2 c", "d"],
    ),
    "a reference too long to be a number": (f"<main>&#{'9' * 5000};", ["\ufffd"]),
    "no main text": (f"{MENU}<footer>{PROSE}</footer>", []),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_expected_content_blocks(rules, case):
    html, expected_blocks = PAGES[case]
    assert extract_page_text(html, rules) == "\n\n".join(expected_blocks)


@pytest.mark.parametrize(
    "markup", ["<div>", "<b>", "<b><div></b>", "</i>", "<", "<a x='", "<!--"]
)
def test_parses_repeated_malformed_markup_in_linear_time(markup):
    blocks, _ = split_blocks("<p>text</p>" + markup * 30_000)
    assert blocks[0].text == "text"


def test_handles_null_duplicate_and_long_pages_with_existing_text_column(spark):
    long_page = f"<article>{f'<p>{PROSE}' * 5000}</article>"
    rows = [(None, "old"), ("", "old"), (long_page, "old"), (long_page, None)]
    pages_df = make_df(spark, "html string, text string", rows).coalesce(1)
    texts = [row.text for row in extract_main_text(pages_df).collect()]
    assert texts == ["", "", *["\n\n".join([PROSE] * 5000)] * 2]
    assert extract_main_text(pages_df.limit(0)).collect() == []
