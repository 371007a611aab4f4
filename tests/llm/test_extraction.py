"""Test main text extraction on synthetic pages, and CRF decoding against exhaustive search."""

import html
import itertools
import re

import numpy as np
import pytest

from courtmart.llm.corpus import PAGES
from courtmart.llm.extraction import crf
from courtmart.llm.extraction.blocks import parse_page
from courtmart.llm.extraction.layouts import generate_synthetic_pages
from courtmart.llm.extraction.main_text import (
    extract_main_text,
    label_by_landmarks,
    page_main_texts,
    train_extractor,
)
from tests.llm.support import prose, with_colliding_columns
from tests.support import frame, collect_sorted_rows, sample_dir

TITLE = "The title of the piece"
ONE = f"{prose(1, 40)}."
TWO = f"{prose(2, 25)}."
NOISE = f"{prose(3, 45)}."
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>News today</a><li><a href=/c>More</a></ul>"
ARTICLE = f"<h1>{TITLE}</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header><p>{ONE}<p>Short.<aside><p>{NOISE}</p></aside><p>{TWO}
        <section id=comments><h2>Replies</h2><article><p>{NOISE}</p></article></section></article>
        </main><footer><p>{NOISE}</p></footer>""",
    "named boxes": f"""<div class=cookieBar>{NOISE}</div><div id=top-nav>{LINKS}</div>
        <div class="wrap has-sidebar"><div class=post><h1>{TITLE}</h1><div class=post-content>
        <p>{ONE}</p><div class=ad-slot>{NOISE}</div><p>Short.</p><p>{TWO}</p></div></div>
        <div class=comment-list>{f"<div class=comment-content><p>{NOISE}</p></div>" * 9}</div>
        <div id=sidebar><p>{NOISE}</p><p>{NOISE}</p></div></div>""",
    "anonymous boxes": f"""<div>{LINKS}</div><div><p>{NOISE}</p></div><div><div>{ARTICLE}</div>
        <div><h3>Readers</h3>{f"<div><b>someone</b><p>{NOISE}</p></div>" * 5}</div></div>
        <div><h3>See also</h3>{LINKS}</div><div>&copy; Somebody</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{ONE}<br><br>Short.<br> <br>{TWO}
        <td><h4>About</h4><p>{NOISE}</table><center>&copy; Somebody</center>""",
    "inside a form": f"""<form><div class=menu>{LINKS}</div><div>{ARTICLE}</div>
        <div class=footer>{NOISE}</div></form>""",
    "bare": f"{ARTICLE}<form><p>{NOISE}</p><input><button>Send</button></form>",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        frame(spark, "html string, text string", [(None, "a"), ("<p>", None)])
    )


def extract_texts(spark, model, *html_pages):
    pages = frame(
        spark, PAGES.schema, [(n, None, page) for n, page in enumerate(html_pages)]
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages, model), "page_id", "text"
        )
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, model, layout):
    page = f"<html><head><title>{TITLE} | Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_texts(spark, model, page)[0].split("\n\n") == [
        TITLE,
        ONE,
        "Short.",
        TWO,
    ]


def test_held_out_accuracy_on_synthetic_pages(spark, model):
    pages, expected_texts = zip(*generate_synthetic_pages(300, seed=1))
    actual, expected = (
        {
            (n, block)
            for n, text in enumerate(texts)
            for block in text.split("\n\n")
            if block
        }
        for texts in (extract_texts(spark, model, *pages), expected_texts)
    )
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_labels_only_pages_with_main_content_in_landmarks(spark):
    teaser_only = f"<div>{ARTICLE}</div><article><p>Read on</p></article>"
    pages = frame(
        spark, "html string", zip([LAYOUTS["semantic"], teaser_only, ARTICLE, None])
    )
    labels = collect_sorted_rows(label_by_landmarks(pages), "text")
    assert labels == [("\n\n".join([TITLE, ONE, "Short.", TWO]),)]


def test_extracts_exact_article_text_from_sample_pages(spark):
    data_dir = sample_dir("sf0.01")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").drop("url")
    rows = page_main_texts(spark, data_dir).join(pages, "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        blocks = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        assert row.text == "\n\n".join(map(" ".join, filter(None, block_words)))
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("a <b>b</b>c&nbsp;&lt;p&gt;<br>d<P>e\n f<hr>g", ["a bc <p> d", "e f", "g"]),
        (
            "<script>'</p>'</script><style>p{}</style><!-- <p>x --><p>a<p title='>'>b",
            ["a", "b"],
        ),
        (
            "<p hidden>x<p style='display: none'>x</p><svg/>a<noscript><p>x</noscript>b",
            ["ab"],
        ),
        ("<b><p>a</b>b</p></div><ul><li>c<li>d</ul>e<a href=", ["ab", "c", "d", "e"]),
        ("<head></head><p>a", ["a"]),
    ],
)
def test_parses_page_into_text_blocks(page, blocks):
    assert [block.text for block in parse_page(page, {}).blocks] == blocks


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(4)
    model = crf.LinearChainCRF(
        {"a": 0, "b": 1}, rng.normal(size=(2, 3)), rng.normal(size=(3, 3))
    )
    sequences = [
        [(name,) for name in rng.choice(["a", "b"], length)] for length in (4, 0, 1, 6)
    ]

    def score_path(sequence, path):
        emissions = (
            model.emissions[model.features[name], state]
            for (name,), state in zip(sequence, path)
        )
        return sum(emissions) + sum(
            model.transitions[step] for step in itertools.pairwise(path)
        )

    for sequence, path in zip(sequences, crf.viterbi(model, sequences), strict=True):
        best_score = max(
            score_path(sequence, candidate)
            for candidate in itertools.product(range(3), repeat=len(sequence))
        )
        assert score_path(sequence, path) == pytest.approx(best_score)


def test_training_learns_state_transitions():
    sequence = [("first",), *[("other",)] * 7]
    model = crf.train([sequence[:4]] * 50, [[0, 1, 2, 0]] * 50, states=3)
    assert crf.viterbi(model, [sequence])[0].tolist() == [0, 1, 2, 0, 1, 2, 0, 1]


def test_edge_case_rows(spark, model):
    long_page = f"<article>{f'<p>{ONE}' * 5000}"
    nested_page = f"{'<div><b>' * 20_000}{ARTICLE}"
    rows = [(1, "a", None), (2, None, ""), (None, "b", "<nav>x"), (5, "", nested_page)]
    rows += [(4, "c", long_page)] * 2
    result = extract_main_text(
        with_colliding_columns(frame(spark, PAGES.schema, rows)), model
    )
    assert collect_sorted_rows(result) == [
        (None, "b", ""),
        (1, "a", ""),
        (2, None, ""),
        *[(4, "c", "\n\n".join([ONE] * 5000))] * 2,
        (5, "", "\n\n".join([TITLE, ONE, "Short.", TWO])),
    ]
    assert extract_texts(spark, model, None) == [""]


def test_empty_input(spark, tmp_path):
    frame(spark, PAGES.schema, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert page_main_texts(spark, tmp_path).isEmpty()
