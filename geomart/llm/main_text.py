"""Extract the main text of web pages by minimum-cut labelling of their text blocks.

A logistic classifier gives each block a cost per label, and these costs become its edges to the source (content)
and the sink (boilerplate). Blocks that are adjacent, or close in the DOM tree, are connected by smoothness edges
that penalize different labels. The minimum cut gives the lowest-cost labelling of the whole page.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import named_struct
from geomart.llm.block_features import DECLARED, TEXT_PRIOR, extract_block_features
from geomart.llm.columns import or_empty, with_struct_fields
from geomart.llm.groups import bounded_sample
from geomart.llm.html_blocks import Element, Page, parse_page
from geomart.llm.logistic import fit_logistic
from geomart.llm.min_cut import compute_min_cut

MAX_TRAINING_PAGES = 2000
PRIOR_WEIGHTS = tuple(TEXT_PRIOR.values())

# Costs are in nats, and edge capacities are in hundredths of a nat.
_CAPACITY_PER_NAT = 100
_ADJACENCY_NATS = 1.5
_SIBLING_NATS = 0.75
_MAX_TREE_DISTANCE = 6

# Cap the text logit so that text features alone never outweigh a block's explicit markup.
_MAX_TEXT_LOGIT = 4.0

# Blocks from the same site are correlated rather than independent, so the prior strength grows with the sample size.
_PRIOR_STRENGTH = 10.0
_PRIOR_STRENGTH_PER_BLOCK = 0.005


def _tree_distance(page: Page, left: Element, right: Element) -> int:
    """Return the path length between two elements, capped at ``_MAX_TREE_DISTANCE``."""
    for distance in range(_MAX_TREE_DISTANCE):
        if left is right:
            return distance
        deeper, right = (left, right) if left.depth > right.depth else (right, left)
        left = page.elements[deeper.parent]
    return _MAX_TREE_DISTANCE


def smoothness_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    """Yield each block's edges to the previous block, weighted by inverse tree distance, and the previous sibling."""
    boxes = [page.elements[page.elements[block.element].box] for block in page.blocks]
    last_block_by_parent = {}
    for index, box in enumerate(boxes):
        if index:
            distance = max(_tree_distance(page, boxes[index - 1], box) - 1, 1)
            yield index - 1, index, round(
                _CAPACITY_PER_NAT * _ADJACENCY_NATS / distance
            )
        if box.parent in last_block_by_parent:
            yield last_block_by_parent[box.parent], index, round(
                _CAPACITY_PER_NAT * _SIBLING_NATS
            )
        last_block_by_parent[box.parent] = index


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the content blocks of a page in document order, one per line."""
    page = parse_page(html)
    if not page.blocks:
        return ""
    block_features = extract_block_features(page)
    logits = np.clip(
        np.array([block.features for block in block_features]) @ weights,
        -_MAX_TEXT_LOGIT,
        _MAX_TEXT_LOGIT,
    )
    logits += [block.markup for block in block_features]
    costs = np.logaddexp(0, np.column_stack([logits, -logits]))
    is_content = compute_min_cut(
        np.rint(costs * _CAPACITY_PER_NAT).astype(int).tolist(), smoothness_edges(page)
    )
    return "\n".join(block.text for block in compress(page.blocks, is_content))


def fit_block_classifier(
    pages_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> tuple[float, ...]:
    """Fit the text feature weights on a deterministic sample of at most ``max_pages`` full pages.

    Training labels come from blocks whose markup identifies them as content or boilerplate; the fitted weights then
    classify blocks without such markup. The classes are weighted equally, since the amount of boilerplate a site marks
    up says nothing about its other blocks. Only counts of the few possible feature patterns are collected to the driver.
    """

    def extract_labelled_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (
                block
                for html in batch["html"]
                for block in extract_block_features(parse_page(html.as_py()))
            )
            if labelled := [block for block in blocks if abs(block.markup) >= DECLARED]:
                features = [block.features for block in labelled]
                labels = [block.markup > 0 for block in labelled]
                yield pa.record_batch({"features": features, "is_content": labels})

    pages_df = pages_df.select(or_empty("html").alias("html"))
    sample_df = bounded_sample(
        pages_df, F.xxhash64("html"), pages_df.count(), max_pages
    )
    patterns = sample_df.mapInArrow(
        extract_labelled_blocks, "features array<double>, is_content boolean"
    ).groupBy("features")
    pattern_rows = sorted(
        patterns.agg(
            F.count_if("is_content"), F.count_if(~F.col("is_content"))
        ).collect()
    )
    counts = np.array([row[1:] for row in pattern_rows]).reshape(-1, 2)
    if not counts.any(axis=0).all():
        return PRIOR_WEIGHTS
    content, boilerplate = (counts / counts.sum(axis=0) * counts.sum() / 2).T
    features = np.array([row.features for row in pattern_rows])
    prior = np.array(PRIOR_WEIGHTS)
    prior_strength = _PRIOR_STRENGTH + _PRIOR_STRENGTH_PER_BLOCK * counts.sum()
    return tuple(
        fit_logistic(
            features, content, content + boilerplate, prior, prior_strength
        ).tolist()
    )


def extract_main_text(
    pages_df: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add ``text``: the main content of the full ``html``, without menus, ads, notices, forms, comments or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Blocks with tied label costs are dropped. Null, empty or contentless HTML yields an empty string,
    and malformed markup is parsed on a best-effort basis. Rows are processed independently without a shuffle, so null
    ids and duplicate rows need no special handling. Any existing ``text`` column is overwritten, and empty input
    returns no rows.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), weights) for html in documents),
            pa.string(),
            size=len(documents),
        )

    return with_struct_fields(
        pages_df,
        named_struct(text=F.arrow_udf(extract_batch, "string")(or_empty("html"))),
    )
