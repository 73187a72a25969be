"""Test main-text extraction on handwritten layouts, and min-cut against exhaustive search."""

import html
import re
from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from segue.llm import queries
from segue.llm.html_blocks import Page
from segue.llm.html_extraction import extract_main_text
from segue.llm.min_cut import min_cut_source_side
from segue.sources.inputs import create_local_dataframe
from tests.llm.corpus import random_text, with_conflicting_columns

ONE, TWO, OTHER = (random_text(n, 40) + "." for n in range(3))
MENU = "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(5))
FRAGMENTS = [*"<>/=\"' xp&", "<p>", "</p>", "<li>", "<svg/>", "<!--", "<a href"]

# Synthetic pages paired with their expected article text blocks.
LAYOUTS = [
    (None, []),
    ("", []),
    (ONE, [ONE]),
    (f"<nav>{MENU}</nav><footer>{OTHER}</footer>", []),
    (
        f"<title>Tab</title><body class='has-sidebar'><header><h1>Site</h1>{OTHER}</header>"
        f"<div id=cookieNotice>{OTHER}</div><main><article><header><h1>A &amp; B</h1></header>"
        f"<p>{ONE}<div class='ad-slot'>{OTHER}</div><p>No.<div class=ad>{OTHER}</div>"
        f"<ul><li>First<li>Se<b>co</b>nd</ul><form><label>{OTHER}</label></form><p>{TWO}"
        f"<section class=comments><article><p>{OTHER}</article></section></article>"
        f"<div>{OTHER}</div></main><aside><article>{OTHER}</article></aside>",
        ["A & B", ONE, "No.", "First", "Second", TWO],
    ),
    (
        f"<div><ul>{MENU}</ul></div><div><h1>Title</h1><div>{ONE}</div><div>Short line</div>"
        f"<div>{TWO}</div></div><div><div>(c) Someone</div><ul>{MENU}</ul></div>",
        ["Title", ONE, "Short line", TWO],
    ),
    (
        f"<form><table><tr><td class=menu>{MENU}<td class=content><p>{ONE}<p>{TWO}</table></form>",
        [ONE, TWO],
    ),
    (
        "<ARTICLE><script>if (a<b) x='</p>'</script><style>p{}</style><!-- <p>no</p> -->"
        "<p title='a>b'> 1 &lt; 2&#33;\n\t3 < 4<br>&eacute;&#x1F600; <i hidden>no</i></b></p>"
        "<p style='display: none'>no</p><p>End<!-- never closed",
        ["1 < 2! 3 < 4 é\U0001f600", "End"],
    ),
    ("<article>" + f"<div><p><b>{ONE}" * 5000, [ONE] * 5000),
]


def pages(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df).withColumnRenamed("words", "text")


def test_extracts_main_text_from_layouts_and_edge_cases(spark):
    rows = [
        (n, f"https://example.com/{n}", page) for n, (page, _) in enumerate(LAYOUTS)
    ]
    actual = extract_main_text(
        pages(spark, [*rows, rows[2], (None, None, ONE)])
    ).collect()
    assert len(actual) == len(rows) + 2
    for row in actual:
        expected_blocks = [ONE] if row.page_id is None else LAYOUTS[row.page_id][1]
        assert row.text == "\n\n".join(expected_blocks) and row.n_chars == len(row.text)


def test_extraction_is_stable_with_classifier_trained_on_other_pages(
    spark, sample_dirs
):
    layouts_df = pages(
        spark, [(-n - 1, None, page) for n, (page, _) in enumerate(LAYOUTS[:-1])]
    )
    pages_df = queries.read_table(spark, sample_dirs["0.01"], "pages").unionByName(
        layouts_df, True
    )
    for row in extract_main_text(pages_df).filter("page_id < 0").collect():
        assert row.text == "\n\n".join(LAYOUTS[-row.page_id - 1][1])


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_returns_article_text(spark, sample_dirs):
    expected = {}
    for row in queries.read_table(spark, sample_dirs["0.01"], "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        blocks = [
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        ]
        expected[row.page_id] = "\n\n".join(filter(None, blocks))
    actual = queries.page_main_texts(spark, sample_dirs["0.01"]).collect()
    assert {row.page_id: row.text for row in actual} == expected


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_blocks_are_trimmed_and_non_empty_for_any_markup(parts):
    assert all(
        block.text == block.text.strip() != "" for block in Page("".join(parts)).blocks
    )


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_returns_minimum_cost_labelling(terminals, edges):
    def cost(labels):
        unary = sum(abs(w) for w, label in zip(terminals, labels) if label != (w > 0))
        return unary + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_source_side(terminals, edges)) == min(
        product([False, True], repeat=7), key=cost
    )
