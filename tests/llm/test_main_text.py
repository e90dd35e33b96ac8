import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlink.llm.html_blocks import parse_blocks
from rosterlink.llm.main_text import BlockRules, Label, extract_main_text
from rosterlink.llm.queries import html_extraction
from tests.llm.support import stored, table, with_conflicting_columns
from tests.support import to_multiset

PROSE = " ".join(
    ["The river rose in the night and it was over the bridge by morning."] * 4
)
MEDIUM = (
    "It was the first time that the water had come as far as the old mill on the hill."
)
KEYWORDS = " ".join(["cheap flights hotels insurance"] * 8)
LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li></ul>'

PAGES = {
    "short block between good ones": (
        f"{LINKS}<div>{PROSE}</div><div><div>Ok.</div></div><div>{PROSE}</div>{LINKS}",
        f"{PROSE} Ok. {PROSE}",
    ),
    "short block between bad ones": (
        f"<p>{PROSE}</p>{LINKS}<p>Follow us</p>{LINKS}",
        PROSE,
    ),
    "short blocks at the border": (
        f"<div>Site</div><div><h2>Flood</h2><p>{PROSE}</p><p>End.</p></div><div>2024</div>{LINKS}",
        f"Flood {PROSE} End.",
    ),
    "nearly good alone and beside good": (
        f"<div>{MEDIUM}</div>{LINKS}<div><p>{PROSE}</p></div><div>{MEDIUM}</div>",
        f"{PROSE} {MEDIUM}",
    ),
    "keywords": (
        f"<p>{PROSE}</p><div>{KEYWORDS}</div><p>{PROSE}</p>",
        f"{PROSE} {PROSE}",
    ),
    "furniture full of prose": (
        f'<header>{PROSE}</header><div class="cookie-notice">{PROSE}</div><p>{MEDIUM}</p>'
        f'<aside>{PROSE}</aside><div id="userComments"><article>{PROSE}</article></div>'
        f'<form><label>{PROSE}</label></form><div role="contentinfo">{PROSE}</div>',
        MEDIUM,
    ),
    "marked article": (
        f"<div>{PROSE}</div><article><header><h1>Flood</h1>by A. Writer</header><p>{KEYWORDS}"
        '<div class="ad">Buy</div><p>Hi.<div class="ad">Buy</div>'
        f"<h3>See also</h3>{LINKS}</article>",
        f"Flood {KEYWORDS} Hi.",
    ),
    "nameless notice and comments": (
        f"<div><p>{MEDIUM}</p></div><div><div><h1>Flood</h1><p>{PROSE}<p>{KEYWORDS}<ul><li>End</ul>"
        f"</div><div><h3>Replies</h3><div><p>{PROSE}</div><div><p>{PROSE}</div></div></div>",
        f"Flood {PROSE} {KEYWORDS} End",
    ),
    "headline apart from its text": (
        f"<div><div><h1>Flood</h1></div><div><p>{PROSE}<p>Ok.</div></div><div><p>{MEDIUM}</div>",
        f"Flood {PROSE} Ok.",
    ),
    "a form around the whole page": (
        f'<form>{LINKS}<h1>Flood</h1><p>{PROSE}</p><div class="ad">{MEDIUM}</div></form>',
        f"Flood {PROSE}",
    ),
    "teaser": (
        f"<article><p>Next</p></article>{LINKS}<div><p>{PROSE}</p></div>",
        PROSE,
    ),
    "names that only look like furniture": (
        '<body class="sidebar"><form><main><div class="has-sidebar shadow">Hi.</div></main></form>',
        "Hi.",
    ),
    **{
        f"a section named {name}": (
            f'<article><p>{PROSE}<section id="{name}"><h2>More</h2><p>{MEDIUM}</section></article>',
            f"{PROSE} More {MEDIUM}",
        )
        for name in ("side-effects", "related-work", "market-share", "discussion")
    },
    **{
        f"an article classed as {name}": (
            f'<article class="post {name}"><p>{PROSE}',
            PROSE,
        )
        for name in ("social-policy", "comments-open", "sponsored")
    },
    "comments of a program": (
        f'<article><p>{PROSE}<pre>x <span class="hljs-comment">#a</span> <i class="comment">#b',
        f"{PROSE} x #a #b",
    ),
    "references and white space": (
        "<article><p> a&amp;lt;b \n\t&#233;&#xe9;&nbsp;c<br>d<b>e</b>f<p>g</article>",
        "a&lt;b éé c def g",
    ),
    "hidden things": (
        '<title>t</title><style>p{}</style><article>a<script>x="</p>"</script><!-- <p>b -->'
        '<span hidden>c</span> <a href="/">d</a> <span class="ad">e</span>fgh</article>',
        "a d fgh",
    ),
    "broken markup": (
        "</div><article><p class=ad>no<p><i>yes<![odd]></b></article><div",
        "yes",
    ),
    "nothing but links": (LINKS, ""),
}


@pytest.mark.parametrize("case", PAGES)
def test_main_text(case):
    page, expected = PAGES[case]
    assert BlockRules().main_text(page) == expected


def test_first_pass_labels_blocks():
    page = "".join(f"<div>{text}</div>" for text in (PROSE, MEDIUM, "Ok.", KEYWORDS))
    labels = list(
        map(BlockRules().label, parse_blocks(f'{page}<a href="/">{PROSE}</a>'))
    )
    assert labels == [
        Label.GOOD,
        Label.NEARLY_GOOD,
        Label.UNCLEAR,
        Label.BAD,
        Label.BAD,
    ]


_HTML_FRAGMENTS = "<p> </p> <article> </article> <nav> <a href> </a> <svg> <li> <![ <!-- < > &#x; , x".split()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*_HTML_FRAGMENTS, "<h1>", "<form>", "<div>", " ", "\n", "." * 80]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = BlockRules().main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_long_and_duplicate_rows(spark):
    nested_html = "<div>" * 5_000 + f"<p>{PROSE}</p>" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>😀</p>"),
        (None, "<p>😀</p>"),
        (3, nested_html),
    ]
    pages = with_conflicting_columns(
        table(spark, rows, "page_id long, html string"), "text", "n_chars"
    )
    full_text = " ".join([PROSE] * 5_000)
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "😀", 1),
        (None, "😀", 1),
        (3, full_text, len(full_text)),
    ]
    assert to_multiset(
        extract_main_text(pages).select("page_id", "text", "n_chars")
    ) == to_multiset(expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text("gnukl", max_size=12).filter(lambda kinds: "g" in kinds))
def test_both_passes_match_brute_force_without_semantic_markup(kinds):
    texts = {
        "g": PROSE,
        "n": MEDIUM,
        "u": "Ok.",
        "k": KEYWORDS,
        "l": f'<a href="/">{PROSE}</a>',
    }

    def should_keep(index):
        neighbors = kinds[:index].rstrip("nu")[-1:], kinds[index + 1 :].lstrip("nu")[:1]
        return neighbors.count("g") >= {"g": 0, "n": 1, "u": 2}.get(kinds[index], 3)

    blocks = [f"{texts[kind]} {index}" for index, kind in enumerate(kinds)]
    page = "".join(f"<div><div>{block}</div></div>" for block in blocks)
    assert BlockRules().main_text(page) == " ".join(
        b for n, b in enumerate(blocks) if should_keep(n)
    )


def test_extraction_requires_first_pass_labels(sample_dir, monkeypatch):
    rules = BlockRules()
    pages = [page for (page,) in stored(sample_dir, "pages", "html")]
    prose_pages = [
        page for page in pages if Label.GOOD in map(rules.label, parse_blocks(page))
    ]
    # Disable the fallback seed block, which is only needed for pages with no GOOD block.
    monkeypatch.setattr(
        "rosterlink.llm.main_text._with_seed", lambda labelled_blocks: labelled_blocks
    )
    assert prose_pages and all(
        rules.main_text(page) == article(page) for page in prose_pages
    )
    monkeypatch.setattr(BlockRules, "label", lambda rules, block: Label.UNCLEAR)
    assert not any(rules.main_text(page) == article(page) for page in pages)


def test_query_returns_article_text(spark, sample_dir):
    pages = stored(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, article(page), len(article(page)))
        for page_id, url, page in pages
    ]
    assert to_multiset(html_extraction(spark, sample_dir)) == to_multiset(expected)
