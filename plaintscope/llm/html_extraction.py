"""Extract the main text of HTML pages using minimum-cut labelling.

A logistic classifier scores each text block with its log-odds of being content, which sets the
capacity of its edge to the source or sink. Edges between blocks that are adjacent or close in the
DOM penalise giving them different labels. The minimum cut is the lowest-cost labelling of the whole
page, so a line of links inside the article is kept while a full sentence in a menu is dropped.
"""

import math
import re
from collections.abc import Iterator
from operator import mul
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from plaintscope.llm import arrays
from plaintscope.llm.corpus import Batches, map_batches, saved
from plaintscope.llm.html_blocks import Block, Page, parse_page
from plaintscope.llm.html_layout import (
    BOILERPLATE_NAMES,
    TEXT_TAGS,
    element_signature,
    analyze_layout,
)
from plaintscope.llm.min_cut import solve_min_cut
from plaintscope.runtime.session import register_pickle_by_value, repartition_if_small

_BOILERPLATE_NOTICE = re.compile(
    r"©|all rights reserved|cookies|privacy policy|^advertisement|^sponsored"
)

_COST_UNIT = 100
_ADJACENT_EDGE_WEIGHT = 0.2
_SIBLING_EDGE_WEIGHT = 1.6
_SAME_SIGNATURE_EDGE_WEIGHT = 0.4


class BlockFeatures(NamedTuple):
    """Classifier features for a block, each in [0, 1]. Also used to hold the model weights."""

    bias: float
    length: float
    ends_sentence: float
    link_share: float
    notice_words: float
    headline: float
    in_main_region: float
    in_content_markup: float
    in_furniture: float
    in_inset: float


# Log-odds weights based on HTML conventions. Use :func:`fit_block_weights` if labelled data exists.
DEFAULT_WEIGHTS = BlockFeatures(-4.5, 3.0, 0.5, -5.0, -1.5, 4.5, 5.5, 0.7, -14.0, -5.5)


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, space-joined in document order.

    Pages are parsed in full, character references are decoded, and whitespace within a block is
    collapsed. Null or empty pages, and pages with no content, produce an empty string. Each row is
    processed independently, regardless of its other columns, and an existing ``text`` column is
    overwritten. Empty input produces no rows.
    """
    register_pickle_by_value()

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.balanced_slices(
                arrays.byte_sizes(batch), arrays.BATCH_BYTES
            ):
                texts = [
                    extract_page_text(html or "", weights)
                    for html in batch[row_slice].to_pylist()
                ]
                yield pa.array(texts, pa.string())

    return repartition_if_small(pages).withColumn(
        "text", extract(make_valid_utf8("html"))
    )


def fit_block_weights(
    labelled_pages: DataFrame, reg_param: float = 1e-4
) -> BlockFeatures:
    """Train the classifier on pages (``html``) labelled with their main ``text``."""

    def generate_examples(batches: Batches) -> Iterator:
        for batch in arrays.split_batches(batches):
            features, labels = [], []
            for html, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
                page = parse_page(html, BOILERPLATE_NAMES)
                features += [
                    list(map(float, row)) for row in extract_block_features(page)
                ]
                labels += [
                    float(f" {block.text} " in f" {text} ") for block in page.blocks
                ]
            yield features, labels

    train_df = map_batches(
        labelled_pages.select("html", "text").dropna(),
        generate_examples,
        "features array<double>, label double",
    )
    train_df = saved(train_df, "blocks").withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(regParam=reg_param, standardization=False).fit(train_df)
    # The constant bias feature gets a zero coefficient, so use the intercept instead.
    return BlockFeatures(model.intercept, *model.coefficients.toArray()[1:].tolist())


def extract_page_text(html: str, weights: BlockFeatures = DEFAULT_WEIGHTS) -> str:
    """Return the main text of a single page."""
    page = parse_page(html, BOILERPLATE_NAMES)
    logits = (sum(map(mul, row, weights)) for row in extract_block_features(page))
    edges = (
        (u, v, round(_COST_UNIT * edge_weight))
        for u, v, edge_weight in _build_block_edges(page.blocks)
    )
    labels = solve_min_cut([round(_COST_UNIT * logit) for logit in logits], edges)
    return " ".join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def extract_block_features(page: Page) -> list[BlockFeatures]:
    """Compute features for each block from its text and the page layout."""
    layout = analyze_layout(page)
    return [
        BlockFeatures(
            bias=1,
            length=min(math.log1p(len(block.text) / 6) / math.log(41), 1),
            ends_sentence=block.text[-1] in '.!?…。"”',
            link_share=block.link_share,
            notice_words=len(block.text) < 300
            and bool(_BOILERPLATE_NOTICE.search(block.text.lower())),
            headline=block.element in layout.headlines,
            in_main_region=block.element in layout.main_region,
            in_content_markup=block.element in layout.marked_content,
            in_furniture=block.element in layout.furniture,
            in_inset=block.element in layout.insets,
        )
        for block in page.blocks
    ]


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between related blocks.

    Each block is connected to the previous block, its previous sibling, and the most recent block
    with the same element and parent signatures.
    """
    last_index_by_key = {}
    for index, block in enumerate(blocks):
        element = block.element
        container = element.parent if element.tag in TEXT_TAGS else element
        for group_key, edge_weight in (
            (None, _ADJACENT_EDGE_WEIGHT),
            (container, _SIBLING_EDGE_WEIGHT),
            (
                (element_signature(element), element_signature(element.parent)),
                _SAME_SIGNATURE_EDGE_WEIGHT,
            ),
        ):
            if group_key in last_index_by_key:
                yield last_index_by_key[group_key], index, edge_weight
            last_index_by_key[group_key] = index
