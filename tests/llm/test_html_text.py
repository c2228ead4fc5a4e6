import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bitsieve.llm import html_text
from bitsieve.llm.html_text.dom import Nodes
from bitsieve.llm.html_text.extraction import select_content_nodes
from bitsieve.llm.queries import extract_page_texts
from tests.llm.samples import LONG_TEXT, random_text, with_conflicting_columns

A = random_text(60, 1)
B = random_text(45, 2)
C = random_text(70, 3)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{random_text(2, n)}</a>" for n in range(6))
    + "</ul>"
)
# Synthetic pages paired with their expected main-text blocks.
PAGES = [
    (None, []),
    ("", []),
    (f"<nav>{LINKS}</nav><footer>{B}</footer>", []),
    (A, [A]),
    ("<article><p>Hi</p></article>", ["Hi"]),
    (f"<article><p>a &lt;b&gt;&nbsp;\n c<br>d<i>e</i><p>{A}", ["a <b> c de", A]),
    (
        f"<main><p>{LONG_TEXT}</p><p>end</p></main><footer>x</footer>",
        [LONG_TEXT, "end"],
    ),
    ("<article>" + f"<p>{B}</p>" * 3000 + "</article>", [B] * 3000),
    ("<div>" * 5000 + f"<p>{A}<p>{B}", [A, B]),
    (
        f"""<html><head><title>t</title><script>"<p>no</p>"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1>{LINKS}</header>
        <div id="cookie-notice">{random_text(30)}<button>OK</button></div>
        <main><article><h1>Title</h1><p>{A}</p><div class="ad">{random_text(40)}</div><h2>Part</h2>
        <ul><li>{B}<li>short</ul><form>{random_text(9)}<input></form><p hidden>{random_text(50)}</p></article>
        <section id="comments"><h3>Replies</h3><div><p>{random_text(300)}</p></div></section></main>
        <aside><p>{random_text(90)}</p></aside><footer>{random_text(20)}</footer></body></html>""",
        ["Title", A, "Part", B, "short"],
    ),
    (
        f"""<div>{LINKS}</div><div><h1>Plain</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>
        <div>{LINKS}</div><div>All rights reserved</div>""",
        ["Plain", A, B, C],
    ),
    (
        f"""<div class="menu">{LINKS}</div><div class="post"><div>{A}</div><div>{B}</div></div>
        <div class="commentList"><p>{C}</p></div><div id="footer">{random_text(12)}</div>""",
        [A, B],
    ),
    (
        f"""<div class="content-sidebar-wrap"><article><h1>Title</h1><p>{A}</p></article>
        <div class="comments"><article><p>{C}</p></article></div></div><footer>{B}</footer>""",
        ["Title", A],
    ),
]


@pytest.fixture(scope="module")
def forest(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    examples = html_text.labelled_by_landmarks(pages).union(
        html_text.labelled_layouts(spark)
    )
    return html_text.fit_extractor(examples)


def test_extracts_exact_article_text_from_unseen_pages(spark, data_root, forest):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    for row in html_text.extract_main_text(pages, forest).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (html.unescape(re.sub("<[^>]*>", "", x)) for x in article.split("<p>"))
        assert row.text == "\n\n".join(
            filter(None, (" ".join(x.split()) for x in blocks))
        )


def test_extracts_text_from_edge_case_and_duplicate_pages(spark, forest):
    rows = [(n, page, "replaced") for n, (page, _) in enumerate(PAGES)] * 2
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "n int, html string, text string")
    )
    result = html_text.extract_main_text(pages, forest).collect()
    assert len(result) == len(rows)
    assert [row.n for row in result if row.text != "\n\n".join(PAGES[row.n][1])] == []


def test_precision_and_recall_on_held_out_layouts(spark, forest):
    result = html_text.extract_main_text(
        html_text.labelled_layouts(spark, 300, seed=9), forest
    )
    pairs = [
        (set(x.text.split("\n\n")), set(x.main_text.split("\n\n")))
        for x in result.collect()
    ]
    correct_chars = sum(
        len(block) for actual, expected in pairs for block in actual & expected
    )
    assert (
        correct_chars / sum(len(block) for actual, _ in pairs for block in actual)
        > 0.95
    )
    assert (
        correct_chars / sum(len(block) for _, expected in pairs for block in expected)
        > 0.95
    )


def test_node_selection_is_optimal_under_ancestor_constraint():
    nodes = Nodes(["<div>a<p>b</p><ul><li>c<li>d</ul></div>", "e"])
    masks = np.array(list(itertools.product([False, True], repeat=len(nodes.texts))))
    valid_masks = masks[(masks <= masks[:, nodes.parent]).all(axis=1)]
    for margins in np.random.default_rng(0).normal(size=(200, len(nodes.texts))):
        best_mask = valid_masks[np.argmax(valid_masks @ margins)]
        assert (select_content_nodes(nodes, margins) == best_mask).all()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ / <! <!-- <p <a <li <script div = ' x & &# 9".split())
    )
)
def test_malformed_html_parses_into_valid_tree(fragments):
    nodes = Nodes(["".join(fragments), " ".join(fragments), "&#" + "9" * 5000])
    assert (nodes.end <= nodes.end[nodes.parent]).all() and len(nodes.roots) == 3


def test_empty_input_returns_no_rows(spark, empty_dir):
    result = extract_page_texts(spark, empty_dir)
    assert (
        result.columns == ["page_id", "url", "text", "n_chars"]
        and result.collect() == []
    )
