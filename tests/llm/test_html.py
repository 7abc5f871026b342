"""Tests for HTML block parsing, labeller gradients and text extraction. All pages are synthetic."""

import html
import re
from copy import deepcopy
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from meterflow.llm.html import extract_main_text, train_labeller
from meterflow.llm.html.blocks import parse_page
from meterflow.llm.html.examples import LayoutGenerator
from meterflow.llm.html.labeller import BlockLabeller
from meterflow.llm.queries import read_table
from tests.llm.support import (
    collect_by_id,
    generate_paragraph,
    collect_dicts,
    table,
    with_conflicting_columns,
    words,
)

SCHEMA = "page_id long, html string"
FIRST, SECOND, OTHER = (generate_paragraph(Random(seed), 3) for seed in range(3))
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
STORY = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}"
UNSEEN_LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><main>{STORY}</main><aside><p>{OTHER}</p></aside>",
    f'<div id="cookieNotice">{OTHER}</div><div class="post-content">{STORY}</div>'
    f'<div id="comments"><h3>2 comments</h3><div class="comment"><p>{OTHER}</p></div></div>',
    f'<article><h1>Title</h1><p>{FIRST}</p><div class="ad-slot">{OTHER}</div><p>{SECOND}</p>'
    f"<form><label>Your name</label><input><button>Send</button></form>"
    f'<section class="comments"><article><p>{OTHER}</p></article></section></article>',
    f'<div class="x1">{LINKS}</div><div class="x2">{STORY}</div>'
    f'<div class="x3">© 2020 All rights reserved. <a href="/p">Privacy</a></div>',
    f'<table><tr><td class="menu">{LINKS}<td>{STORY}<td class="sidebar"><p>{OTHER}</table>',
]
NAV = f"<nav>{LINKS}</nav>"
FOOT = "<footer>© Example</footer>"
ARTICLE = "<article><h1>{title}</h1>{body}</article>"
DEEP = "".join(f'<div class="{word}">' for word in words(Random(0), 200, "bb"))
# Content wrappers with boilerplate-like names, and boilerplate with names unseen in training.
TRICKY_LAYOUTS = {
    **{
        name: f'{NAV}<div class="{name}">{ARTICLE}</div>{FOOT}'
        for name in (
            "layout has-sidebar",
            "no-sidebar",
            "overflow-hidden",
            "content-sidebar-wrap",
        )
    },
    "page in a form": f'<form id="aspnetForm">{NAV}{ARTICLE}{FOOT}</form>',
    "open comments": NAV
    + ARTICLE.replace("<article>", '<article class="comments-open">')
    + FOOT,
    "comments": f'{NAV}{ARTICLE}<div class="comments">{{other}}</div>{FOOT}',
    "foreign comments": f'{NAV}{ARTICLE}<div class="kommentare">{{other}}</div>{FOOT}',
    "many foreign comments": f'{NAV}{ARTICLE}<section id="leserpost">{"{other}" * 150}</section>',
    "foreign advert": f'{NAV}<div class="werbung">{{other}}</div>{ARTICLE}{FOOT}',
    "foreign furniture in main": f'<main>{ARTICLE}<div class="encart">{{other}}</div></main>',
    "header": NAV + "<article><header><h1>{title}</h1></header>{body}</article>" + FOOT,
    "teaser": f"{NAV}{ARTICLE}<aside><article><h2>More</h2>{{other}}</article></aside>{FOOT}",
    "deep": NAV
    + "<article><h1>{title}</h1>{body}"
    + f'{DEEP}<div id="comments">{DEEP}{{other}}',
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_labeller(
        read_table(spark, sample_dir, "pages").where("page_id % 2 = 0")
    )


def extract_texts(spark, labeller, pages):
    rows_by_id = collect_by_id(
        extract_main_text(table(spark, SCHEMA, enumerate(pages)), labeller), "page_id"
    )
    return [rows_by_id[page_id]["text"] for page_id in range(len(pages))]


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<p>a &amp;\n <b>b</b>c&#33;<br>d<p>&lt;e&gt;", ["a & bc!", "d", "<e>"]),
        (
            '<title>t</title><p>a<script>x="</p>"</script> b<!-- c --><style>p{}</style>',
            ["a b"],
        ),
        ("<div>a<select><option>b</select> c</div></span></p>d", ["a c", "d"]),
        ("<![if IE]>a<![odd[ x ]]> < b &", ["a < b &"]),
        ('<p>cut <a href="/of', ["cut"]),
        ("<p>a<script>never closed", ["a"]),
        ("<p>a <math><mi>x</mi><annotation>tex</annotation></math> b", ["a x b"]),
        (
            "<p><x-y>a</x-y> b <x-y>c</x-y></p><x-y>d <x-y>e</x-y> f</x-y>g",
            ["a b c", "d e f", "g"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parse_page_extracts_text_blocks(markup, texts):
    assert [block.text for block in parse_page(markup).blocks] == texts


def test_gradients_match_finite_differences():
    generator = LayoutGenerator([FIRST, SECOND], seed=1)
    rng = np.random.default_rng(1)
    examples = [generator.example() for _ in range(4)]
    model = BlockLabeller(examples, epochs=0, seed=1)
    model.weights = {
        name: rng.normal(0, 0.2, param.shape) for name, param in model.weights.items()
    }
    pages, labels = zip(*examples)
    batch = model.encode(pages), np.concatenate(labels)
    loss, gradients = model.loss_and_slopes(*batch)
    for name, weights in model.weights.items():
        perturbation = rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        loss_delta = model.loss_and_slopes(*batch)[0] - loss
        weights -= perturbation
        assert loss_delta == pytest.approx(
            np.sum(gradients[name] * perturbation), rel=1e-3, abs=1e-14
        )


def test_extracts_article_text_from_held_out_pages(spark, sample_dir, labeller):
    held_out_df = read_table(spark, sample_dir, "pages").where("page_id % 2 = 1")
    for row in collect_dicts(extract_main_text(held_out_df, labeller)):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        texts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        )
        assert row["text"] == "\n".join(filter(None, texts))


def test_generalizes_to_unseen_layouts(spark, labeller):
    expected = [f"Title\n{FIRST}\n{SECOND}"] * len(UNSEEN_LAYOUTS)
    assert extract_texts(spark, labeller, UNSEEN_LAYOUTS) == expected


def test_excludes_blocks_on_model_decision_boundary(spark, labeller):
    zeroed_labeller = deepcopy(labeller)
    zeroed_labeller.weights["output"][:] = 0
    assert extract_texts(spark, zeroed_labeller, [f"<article>{STORY}</article>"]) == [
        ""
    ]


def test_decodes_invalid_utf8_as_replacement_characters(spark, labeller):
    # The page deliberately contains invalid UTF-8.
    invalid_html = lit(f"<article><p>{FIRST}".encode() + b"\xff</article>").cast(
        "string"
    )
    pages_df = spark.range(1).select(invalid_html.alias("html"))
    train_labeller(pages_df, layout_pages=1, epochs=1)
    assert extract_main_text(pages_df, labeller).first().text == f"{FIRST}\ufffd"


def test_handles_null_empty_nav_only_and_long_pages(spark, labeller):
    paragraphs = [f"{FIRST} {i}." for i in range(5000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    actual = extract_texts(
        spark, labeller, [None, "", "<html></html>", f"<nav>{LINKS}</nav>", long_page]
    )
    assert actual == ["", "", "", "", "\n".join(paragraphs)]
    assert extract_texts(spark, labeller, [None]) == [""]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    empty_df = table(spark, SCHEMA, [])
    labeller = train_labeller(empty_df, layout_pages=400)
    assert extract_main_text(empty_df, labeller).count() == 0
    pages_df = table(spark, SCHEMA, [(None, f"<article><p>{FIRST}</article>")] * 2)
    rows = collect_dicts(
        extract_main_text(
            with_conflicting_columns(pages_df, "text", "blocks"), labeller
        )
    )
    assert [(row["text"], row["blocks"]) for row in rows] == [(FIRST, "mine")] * 2
