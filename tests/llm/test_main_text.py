"""Token weights fitted on a few layouts extract the article from unseen layouts. All test pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.main_text import (
    find_max_sum_region,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from panelcast.llm.page_tokens import tokenize_page
from panelcast.llm.tables import read_corpus_table
from tests.llm import corpus
from tests.llm.corpus import prose

PAGES_SCHEMA = "page_id bigint, url string, html string"
TRAINING_LAYOUTS = (
    "<nav>{links}</nav><article>{article}</article><div>{noise}</div><footer>{noise}</footer>",
    "<div class='menu'>{links}</div><div class='post'>{article}</div><div class='comments'><p>{noise}</p></div>",
    "<div>{links}</div><div>{article}</div><div><h3>More</h3><p>{noise}</p></div><div>{noise}</div>",
    "<main><div>{article}</div><div><p>{noise}</p>{links}</div></main>",
)
UNSEEN_LAYOUTS = (
    "<body class='has-sidebar'><header><h1>Site</h1>{links}</header><div id=cookie-banner>{noise}</div><main>"
    "<article class='post has-comments'>{article}<section class='comments'><p>{noise}</p></section></article></main>"
    "<aside><article><p>{noise}</p></article></aside><form><p>{noise}</p><button>Send</button></form>",
    "<table><tr><td>{links}<td>{article}<tr><td>{noise}</table>",
    "<div class=x1>{links}</div><div class=x2><p>{noise}</div><div class=x3><div class=x4>{article}</div>"
    "<div class=x5><div class=x6><p>{noise}</p></div><div class=x6><p>{noise}</p></div></div></div><div>{noise}</div>",
    "<DIV ID='Nav'>{links}</DIV></span></div><DIV CLASS='story-content'>{article}",
    "<form id=page><div class=menu>{links}</div><div>{article}</div><div class=footer>{noise}</div></form>",
)
MISLEADING_LAYOUTS = (
    "<div class=postBody>{article}<div class=adSlot>{noise}</div><ol id=commentlist><li>{noise}</ol></div>",
    "<h1 class=masthead>Site</h1><div class=css-1ad3f>{article}<div aria-label='Advertisement'>{noise}</div></div>",
    "<form><div class=content-sidebar-wrap><div>{article}</div><div class=sidebar>{noise}</div></div></form>",
    "<header><h1>Site</h1></header><article class='post tag-social'>{article}</article><p id=comments>{noise}</p>",
    "<nav>{links}<article>{article}</article><footer>{noise}</footer>",
    "<div>{article}</div><div>" + "<p>{noise}</p>" * 40 + "</div>",
    "<div>{article}</div><section>"
    + ("<article>" + "<p>{noise}</p>" * 6 + "</article>") * 3
    + "</section>",
)


def make_page(layout, seed):
    lines = [
        prose(seed, 6),
        prose(seed + 1, 60),
        prose(seed + 2, 3),
        prose(seed + 3, 40),
        "End.",
    ]
    article = "<h1>{}</h1>\n<p>{}</p><h2>{}</h2><p><b>{}<br><p>{}</p>".format(*lines)
    links = (
        "<ul>"
        + "".join(
            f"<li><a href='/{word}'>{word}</a>"
            for word in corpus.random_words(seed + 4, 6)
        )
        + "</ul>"
    )
    return layout.format(
        article=article, links=links, noise=prose(seed + 5, 30)
    ), "\n".join(lines)


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        make_page(layout, seed)
        for layout in TRAINING_LAYOUTS
        for seed in range(0, 50, 10)
    ] + [(None, "a"), ("a", None)]
    return fit_token_weights(
        corpus.with_conflicting_columns(
            corpus.table(spark, rows, "html string, text string")
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_sum_region_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_sum_region(scores)]) == max(sums)


@pytest.mark.parametrize("layout", UNSEEN_LAYOUTS + MISLEADING_LAYOUTS)
def test_extracts_article_from_unseen_layout(weights, layout):
    markup, article = make_page(layout, 100)
    assert extract_page_text(markup, weights) == article
    assert all(
        (weights.score(token) > 0) == bool(token.text)
        for token in tokenize_page(markup)
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<header>Site</header><main><header><h1>{}</h1></header><p>{}</p></main>",
        "<div class=post><h2>{}</h2><div class=entry><p>{}</p></div></div><div>All rights reserved</div>",
        "<div class='layout sidebar-right'><article><h2>{}</h2><p>{}</p></article><aside>More</aside></div>",
    ],
)
def test_preserves_title_across_layouts(weights, layout):
    lines = prose(1, 6), prose(2, 60)
    assert extract_page_text(layout.format(*lines), weights) == "\n".join(lines)


def test_extracts_article_split_across_different_containers(spark):
    def make_split_page(layout, sizes, seed):
        lines = [prose(seed + index, size) for index, size in enumerate(sizes)]
        noise = (
            f"<div><p>{prose(seed + 9, 30)}</p></div><div>{prose(seed + 8, 30)}</div>"
            * 2
        )
        return f"<main>{layout.format(*lines)}{noise}</main>", "\n".join(lines)

    div_layout = "<div class=post><h1>{}</h1><div class=lead>{}</div><div class=text>{}</div></div>"
    paragraph_layout = "<div class=story><h1>{}</h1><div class=one><p>{}</p></div><div class=two><p>{}</p></div></div>"
    cases = (div_layout, (6, 18, 330)), (paragraph_layout, (6, 90, 70))
    rows = [
        make_page(layout, seed)
        for layout in TRAINING_LAYOUTS
        for seed in range(0, 50, 10)
    ]
    rows += [
        make_split_page(*case, seed) for case in cases for seed in range(0, 50, 10)
    ]
    weights = fit_token_weights(corpus.table(spark, rows, "html string, text string"))

    unseen_pages = [
        make_page(layout, 100) for layout in UNSEEN_LAYOUTS + MISLEADING_LAYOUTS
    ]
    for markup, article in [
        make_split_page(*case, 100) for case in cases
    ] + unseen_pages:
        assert extract_page_text(markup, weights) == article


def test_handles_entities_whitespace_and_inline_boilerplate(weights):
    markup = """<title>No</title><script>write("<p>no</p>")</script><article><header><h1>A &amp; B</h1></header>
        <p title="a > b">un<i>broken</i>  &lt;p&gt;\n 1 < 2 &#233;&#x1F642; <a href=/x>link</a><!-- <p>no --></p>
        <div class="ad">no</div><style>p {}</style><p>then<span hidden> no</span> &amp;amp;</p><p>cut off<a hre"""
    assert (
        extract_page_text(markup, weights)
        == "A & B\nunbroken <p> 1 < 2 é🙂 link\nthen &amp;\ncut off"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*'<>/pb=" ', "div", "nav", "script", "!--", "&#", "9" * 5000])
    )
)
def test_extraction_tolerates_malformed_markup(weights, fragments):
    assert "  " not in extract_page_text("".join(fragments), weights)


def test_handles_edge_case_and_very_long_pages(spark, weights):
    paragraphs = [prose(seed, 20) for seed in range(5000)]
    expected = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain text": "plain text",
        "<div>" * 20_000 + "deep": "deep",
    }
    expected["<p>".join(paragraphs)] = "\n".join(paragraphs)
    rows = [(page_id, None, markup) for page_id, markup in enumerate(expected)] + [
        (None, "u", "")
    ] * 2
    result = extract_main_text(
        corpus.with_conflicting_columns(corpus.table(spark, rows, PAGES_SCHEMA)),
        weights,
    )
    texts = ["", "", *expected.values()]
    assert [row[2:] for row in result.orderBy("page_id").collect()] == [
        (text, len(text)) for text in texts
    ]
    assert (
        extract_main_text(corpus.table(spark, [], PAGES_SCHEMA), weights).collect()
        == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir, weights):
    expected = {}
    for row in corpus.load_sample_rows(sample_dir, "pages"):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>.*</article>", row["html"], re.DOTALL)[0]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[row["page_id"]] = "\n".join(filter(None, lines))
    result = extract_main_text(read_corpus_table(spark, sample_dir, "pages"), weights)
    assert dict(result.select("page_id", "text").collect()) == expected


def test_fitting_weights_requires_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_token_weights(corpus.table(spark, [], "html string, text string"))
