"""Train the block classifier on labelled pages and extract main text in a single pass."""

from collections.abc import Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.llm.corpus import PAGES
from courtmart.llm.extraction.blocks import CONTENT, Page, parse_page
from courtmart.llm.extraction.crf import LinearChainCRF, train, viterbi
from courtmart.llm.extraction.features import (
    extract_block_features,
    resolve_inherited_roles,
)
from courtmart.llm.extraction.layouts import generate_synthetic_pages
from courtmart.llm.tokens import map_texts
from courtmart.sources.inputs import read_input
from courtmart.storage import write_scratch_table

BLOCK_SEPARATOR = "\n\n"
# Boilerplate is split into three states so the CRF can learn that a page has a single article.
STATES = BEFORE, MAIN, INSET, AFTER = range(4)


def sample_training_pages(
    pages_df: DataFrame, max_pages: int = 200, max_page_bytes: int = 200_000
) -> DataFrame:
    """Sample up to ``max_pages`` rows by hash, excluding ``html`` over ``max_page_bytes``."""
    eligible_df = pages_df.filter(F.octet_length("html") <= max_page_bytes)
    # Downsample first so that each task does not send a full max_pages rows to the final limit.
    sample_modulus = max(pages_df.count() // (10 * max_pages), 1)
    return (
        eligible_df.filter(F.hash("html") % sample_modulus == 0)
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )


def label_by_landmarks(pages_df: DataFrame) -> DataFrame:
    """Return ``html`` and main ``text`` for pages whose content is in a single ``article`` tag."""

    def label_batch(html_batch: pa.Array) -> tuple:
        return html_batch, [
            _extract_tagged_article(page) for page in _parse_pages(html_batch)
        ]

    return map_texts(
        pages_df.select(_valid_utf8_html()),
        label_batch,
        "html string, text string",
        "html",
    ).dropna()


def train_extractor(
    labelled_df: DataFrame, num_synthetic_pages: int = 800, max_pages: int = 1000
) -> LinearChainCRF:
    """Fit the model on a sample of ``labelled_df`` plus ``num_synthetic_pages`` generated pages.

    ``labelled_df`` holds each page's ``html`` and main ``text``, with blocks joined as in the
    output of ``extract_main_text``. It may be empty. Rows with a null in either column are skipped.
    """
    examples = labelled_df.select(_valid_utf8_html(), "text").dropna()
    examples = [
        *sample_training_pages(examples, max_pages).collect(),
        *generate_synthetic_pages(num_synthetic_pages),
    ]
    pages = _parse_pages(pa.array([html for html, _ in examples], pa.string()))
    labels = [_label_blocks(page, text) for page, (_, text) in zip(pages, examples)]
    return train([extract_block_features(page) for page in pages], labels, len(STATES))


def extract_main_text(pages_df: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Null HTML or a page without an article yields empty text,
    and malformed markup is parsed on a best-effort basis. Duplicate rows and null ids or URLs pass
    through, extra columns are ignored, and empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        pages = _parse_pages(html_batch)
        state_paths = viterbi(model, [extract_block_features(page) for page in pages])
        return [
            [_text(page, states == MAIN) for page, states in zip(pages, state_paths)]
        ]

    return map_texts(
        pages_df.select("page_id", "url", _valid_utf8_html()),
        extract_batch,
        "text string",
        "html",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic and markup-labelled pages."""
    pages_df = read_input(spark, data_dir, PAGES)
    sample_df = write_scratch_table(sample_training_pages(pages_df.select("html")))
    model = train_extractor(write_scratch_table(label_by_landmarks(sample_df)))
    return extract_main_text(pages_df, model).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8("html").alias("html")


def _parse_pages(html_batch: pa.Array) -> list[Page]:
    tag_cache = {}
    return [parse_page(html or "", tag_cache) for html in html_batch.to_pylist()]


def _text(page: Page, block_mask: Sequence[bool]) -> str:
    return BLOCK_SEPARATOR.join(
        block.text for block in compress(page.blocks, block_mask)
    )


def _extract_tagged_article(page: Page) -> str | None:
    roles = resolve_inherited_roles(page)
    article_subtree = set()
    articles = [
        e for e in page.elements if e.tag == "article" and roles[e] == {CONTENT}
    ]
    if len(articles) != 1:
        return None
    for element in page.elements:
        if element is articles[0] or element.parent in article_subtree:
            article_subtree.add(element)
    article_mask = [
        block.box in article_subtree
        and (roles[block.holder] == {CONTENT} or block.box.tag == "h1")
        for block in page.blocks
    ]
    # The tag may only wrap a teaser, so require it to contain most of the candidate text.
    candidate_mask = [
        roles[block.holder] <= {CONTENT} and block.link_share < 0.5
        for block in page.blocks
    ]
    text = _text(page, article_mask)
    return text if 2 * len(text) > len(_text(page, candidate_mask)) else None


def _label_blocks(page: Page, text: str) -> list[int]:
    main_block_texts = set(text.split(BLOCK_SEPARATOR))
    main_indices = {
        idx for idx, block in enumerate(page.blocks) if block.text in main_block_texts
    }
    first = min(main_indices, default=len(page.blocks))
    last = max(main_indices, default=0)
    return [
        (
            MAIN
            if idx in main_indices
            else BEFORE if idx < first else INSET if idx < last else AFTER
        )
        for idx in range(len(page.blocks))
    ]
