"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.main_text import (
    find_max_subarray,
    extract_page_text,
    extract_main_text,
    label_by_markup,
    learn_weights,
)
from shoptrail.llm.queries import read_corpus_table
from tests.llm.corpus import assert_other_columns_preserved, make_corpus_df, prose
from tests.support import assert_rows_equal

FIRST = prose(1, 40)
SECOND = prose(2, 30)
CHATTER = prose(3, 120)
TITLE = "<h1>Fish &amp; chips</h1>"
BODY = f"<p>{FIRST}\n <a href='/x'>a link</a>, un<b>broken</b><br>line</p>"
BODY += f"<ul><li>one<li>two</ul><p>{SECOND}<p>End&#33;</p>"
ARTICLE = (
    f"Fish & chips\n\n{FIRST} a link, unbroken line\n\none\n\ntwo\n\n{SECOND}\n\nEnd!"
)
LINKS = (
    "<ul>" + "<li><a href='/more' title='a > b'>read more here</a></li>" * 6 + "</ul>"
)
HEAD = "<!DOCTYPE html><html><head><title>Site</title><script>x = '<p>no</p>'</script><style>p {}</style></head><body>"
ADVERT = (
    "<div class='ad-slot'><p>Buy this fine thing now</p></div><!-- <p>hidden</p> -->"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}</header>{ADVERT}{BODY}"
    f"<footer>Filed under food</footer><article><p>{CHATTER}</p></article></article></main><aside>{CHATTER}</aside>",
    "named": f"<div class='page has-sidebar'><div id=cookieNotice>{CHATTER}</div><div class=post>{TITLE}"
    f"<div class=share>{LINKS}</div>{BODY}</div><div id=comments><p>{CHATTER}</div><form><p>Reply</p></form></div>",
    "unnamed": f"<div class=x1>{LINKS}</div><div class=x2>{TITLE}{BODY}</div><div>{LINKS}</div><div>Site 2024</div>",
    "table": f"<TABLE><TR><TD>{LINKS}<TD>{TITLE}{BODY}<TD>{LINKS}</TR><TR><TD>Site 2024</TABLE>",
    "teasers": f"<article><p>Another story</p></article><article>{TITLE}{BODY}</article><div><p>{CHATTER}</p></div>",
    "wrapped": f"<form><div class=sidebar-left><div class=sidebar>{CHATTER}</div><article class=comments-open>"
    f"{TITLE.replace('<h1>', '<h1 id=side-dishes>')}{BODY}</article></div></form>",
    "unclosed": f"<p class=notice>We moved<form><main>{TITLE}<p hidden>Not shown{BODY}<script>cut off",
}


@pytest.fixture(scope="module", params=["sample pages", "no pages"])
def weights(request, spark, data_dir):
    pages_df = read_corpus_table(spark, str(data_dir / "sf0.01"), "pages")
    return learn_weights(
        label_by_markup(pages_df.limit(0) if request.param == "no pages" else pages_df)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max_sum


def test_weights_are_negative_for_tags_only(weights):
    assert all(
        (weight < 0) == token_type.endswith("tag")
        for (_, token_type), weight in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert extract_page_text(HEAD + LAYOUTS[layout], weights) == ARTICLE


def test_training_on_labelled_pages_corrects_prior(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        return (
            f"<div>{prose(seed + 100, 30)}</div><div><p>{prose(seed, 40)}</p></div>",
            prose(seed, 40),
        )

    labelled_df = spark.createDataFrame(
        [*map(make_labelled_page, range(20)), (None, "x"), ("x", None)],
        "html string, text string",
    )
    unseen_html, expected = make_labelled_page(50)
    assert (
        extract_page_text(unseen_html, learn_weights(labelled_df.limit(0)))
        != expected
        == extract_page_text(unseen_html, learn_weights(labelled_df))
    )


def test_handles_edge_case_rows(spark, weights):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "1 < 2 &lt;b&gt;&nbsp; </b></div>": "1 < 2 <b>",
        f"x &#{'9' * 5000}; &#{'0' * 5000}65; <a href='": "x \N{REPLACEMENT CHARACTER} A",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>tie</p>{LINKS * 3}<p>two</p>": "tie",
        "<article>" + f"<p>{FIRST}" * 10_000: "\n\n".join([FIRST] * 10_000),
    }
    pages_df = make_corpus_df(
        spark,
        "pages",
        [(None, None, html) for html in expected_by_html] * 2,
        clashing=True,
    )
    extracted_df = extract_main_text(pages_df.selectExpr("*", "1 AS text"), weights)
    assert_rows_equal(
        extracted_df.select("html", "text"), list(expected_by_html.items()) * 2
    )
    assert_other_columns_preserved(extracted_df)
