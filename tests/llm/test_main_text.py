from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geomart.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from geomart.llm.min_cut import compute_min_cut
from geomart.session import create_small_df
from tests.llm.support import with_colliding_columns
from tests.support import collect_row_counts

# The pages and their reader comments are synthetic test data.
FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs to the old stone wall, the council said."
LAST_PARAGRAPH = "Fishing boats are expected back by the weekend, when the new lights will also have been tested."
READER_COMMENT = "I have lived by this harbour for forty years and have never seen it closed for as long as this."
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><p>Yes.</p><p>{LAST_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Harbour reopens\n{FIRST_PARAGRAPH}\nNext\nYes.\n{LAST_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport"))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<!doctype html><title>Title</title><style>p{{}}</style><script>var t = "</p>";</script>
        <header><h1>The Site</h1></header><nav>{NAV_LINKS_HTML}</nav><!-- note --><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</p></aside>
        <form><label>Your name</label><input><button>Send</button></form><footer>&copy; The Site</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookie-notice">{READER_COMMENT}</div>
        <div id="topMenu">{NAV_LINKS_HTML}</div>
        <div id="main"><div class="post-content">{ARTICLE_HTML}</div><div class="x">{READER_COMMENT}</div></div>
        <div class="comment-list"><p>{READER_COMMENT}<p>{READER_COMMENT}<p>{READER_COMMENT}</div>""",
    "nameless boxes": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>Most read</h3>{NAV_LINKS_HTML}</div></div>
        <div>&copy; 2020 The Site. All rights reserved.</div>""",
    "generated names": f"""<div class="c91f">{NAV_LINKS_HTML}</div><div class="x3ad9f">{ARTICLE_HTML}
        <div class="b7e2"><h3>12 comments</h3><div><b>Ann</b><p>{READER_COMMENT}</p></div></div></div><div>{READER_COMMENT}</div>""",
    "no main heading": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div><p>{READER_COMMENT}</p></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Contact us | Imprint</table>",
    "flat": f"{NAV_LINKS_HTML}{ARTICLE_HTML}<p><a href='/top'>Back to top</a></p>",
    "form around all": f"<form id='page'><div class='nav'>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "furniture inside": f"""<article><header><h1>Harbour reopens</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad">{READER_COMMENT}</div><h2>Next</h2><p>Yes.</p>
        <p hidden>{READER_COMMENT}</p><p style="display: none">{READER_COMMENT}<p>{LAST_PARAGRAPH}</p>{NAV_LINKS_HTML}
        <footer>Filed under news.</footer></article>""",
    "unnamed comments inside": f"<article>{ARTICLE_HTML}<section>{f'<article><p>{READER_COMMENT}</article>' * 3}</section></article>",
    "hidden paragraph left open": f"<article>{ARTICLE_HTML.replace('<h2>', f'<p hidden><b>{READER_COMMENT}<h2>')}</article>",
    "run-together names": f"""<div id="mainmenu">{NAV_LINKS_HTML}</div><article>{ARTICLE_HTML}<div class="adslot">{READER_COMMENT}</div>
        <div class="sharebar">{READER_COMMENT}</div><div id="usercomments"><p>{READER_COMMENT}</div></article>""",
    "title outside": f"<nav>{NAV_LINKS_HTML}</nav>"
    + ARTICLE_HTML.replace("</h1>", "</h1><article>")
    + f"</article><p>{READER_COMMENT}</p>",
}


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


@given(st.data())
def test_min_cut_returns_lowest_cost_labelling_with_fewest_content_nodes(data):
    costs = st.integers(0, 6)
    terminals = data.draw(st.lists(st.tuples(costs, costs), min_size=1, max_size=7))
    nodes = st.integers(0, len(terminals) - 1)
    edges = data.draw(st.lists(st.tuples(nodes, nodes, costs), max_size=14))

    def labelling_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        cut_cost = sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
        return cut_cost + sum(
            capacities[label] for capacities, label in zip(terminals, labels)
        ), sum(labels)

    assert tuple(compute_min_cut(terminals, edges)) == min(
        product([False, True], repeat=len(terminals)), key=labelling_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "section",
    [
        f'<section id="social-impact"><h2>Social impact</h2><p>{LAST_PARAGRAPH}</section>',
        f'<h2 id="social-impact">Social impact</h2><p>{LAST_PARAGRAPH}',
        f'<h2><span id="Social_impact">Social impact</span></h2><p>{LAST_PARAGRAPH}',
        f'<div class="address commentary"><h2 class="subheader">Social impact</h2><p class="lead inside">{LAST_PARAGRAPH}</div>',
    ],
)
def test_keeps_content_section_with_boilerplate_like_id_or_class(section):
    html = f'<article>{ARTICLE_HTML}{section}<div id="newsletter"><h2>Newsletter</h2><p>{READER_COMMENT}</div></article>'
    assert extract_page_text(html) == f"{ARTICLE_TEXT}\nSocial impact\n{LAST_PARAGRAPH}"


def test_short_block_is_kept_only_when_neighbors_are_content():
    assert extract_page_text(f"{NAV_LINKS_HTML}<p>Then</p>{NAV_LINKS_HTML}") == ""
    assert (
        extract_page_text(f"<p>{FIRST_PARAGRAPH}</p><p>Then</p><p>{LAST_PARAGRAPH}</p>")
        == f"{FIRST_PARAGRAPH}\nThen\n{LAST_PARAGRAPH}"
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = "<article><p><b>a &amp;lt;\n\t b&nbsp;&#233;&#x1F600;<br><p> un<i>bro</i>ken <a href=x>link</a>. </b>"
    assert (
        extract_page_text(f"{html}<p>All rights reserved.")
        == "a &lt; b é😀\nunbroken link.\nAll rights reserved."
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![]-=\"' a1",
                *"<p> </p> <li> <h1> <td> <script> <svg> </div>".split(),
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


def test_parses_very_long_and_deeply_nested_pages_without_truncation():
    assert extract_page_text(
        "<article>" + f"<p>{FIRST_PARAGRAPH}<div class=ad>Buy</div>" * 10_000
    ) == "\n".join([FIRST_PARAGRAPH] * 10_000)
    assert (
        extract_page_text("<div>" * 20_000 + FIRST_PARAGRAPH + "&#" + "9" * 5000 + ";")
        == FIRST_PARAGRAPH + "�"
    )
    assert (
        extract_page_text(f"<p>{FIRST_PARAGRAPH} &amp" + "<a " * 200_000)
        == extract_page_text(f"<p>{FIRST_PARAGRAPH} &amp")
        == f"{FIRST_PARAGRAPH} &"
    )


def test_trained_classifier_handles_all_layouts_and_edge_cases(spark):
    rows = [(1, "u", html) for html in LAYOUTS.values()] * 2 + [
        (None, None, None),
        (2, "u", ""),
        (3, "u", NAV_LINKS_HTML),
    ]
    pages_df = with_colliding_columns(make_pages_df(spark, rows)).withColumn(
        "TEXT", F.lit("stale")
    )
    weights = fit_block_classifier(pages_df)
    assert weights != PRIOR_WEIGHTS
    expected = {
        (1, ARTICLE_TEXT): 2 * len(LAYOUTS),
        (None, ""): 1,
        (2, ""): 1,
        (3, ""): 1,
    }
    assert (
        collect_row_counts(extract_main_text(pages_df, weights), "page_id", "text")
        == expected
    )


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    assert fit_block_classifier(make_pages_df(spark, [])) == PRIOR_WEIGHTS
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
