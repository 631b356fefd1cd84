"""Extract the main text of web pages using a minimum graph cut.

A classifier scores each text block with its log-odds of being content, which equals the cost of
labelling it boilerplate minus the cost of labelling it content. The scores become the capacities of
the edges to the content and boilerplate terminals. Smoothness edges penalize different labels for
blocks that are neighbours on the page or in the DOM tree. Maximum flow finds the minimum-cost
labelling, which keeps a short line inside an article and drops a long sentence among menus.

The classifier is weakly supervised and needs no labelled pages. It is trained on blocks whose
markup identifies them as content or boilerplate, and generalizes to pages without such markup.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.llm.documents import as_strings, slice_batches, text_or_empty
from pixelloom.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    UNMARKED,
    Block,
    parse_blocks,
)
from pixelloom.llm.min_cut import find_source_side

TRAINING_PAGES = 2_000

# Each block has two binned features: link density and length in characters.
_LINK_DENSITY_BINS = (0.3, 0.6)
_LENGTH_BINS = (20, 45, 90, 180)
_PRIOR_LOG_ODDS = np.add.outer([0.0, -1.5, -5.0], [-1.5, -1.0, 0.0, 1.2, 2.0])
_PRIOR_PSEUDOCOUNT = 50
# Clip the learned log-odds so that only link density can outweigh article markup, and very short
# blocks never score as content on their features alone.
_LOWEST = np.array([[-1.5], [-2.5], [-6.0]])
_HIGHEST = np.array([-0.5, 0.0, 1.0, 2.0, 2.0])

# Log-odds adjustments for a block's position on the page.
_NAMED_BOILERPLATE = -8.0
_NAMED_CONTENT = 3.5
_BESIDE_NAMED = -2.5
_IN_DENSEST = 2.0
_BESIDE_DENSEST = -1.0
_HEADING = 1.0

# Penalties for a label change between consecutive blocks on the page, under the same parent and
# under the same grandparent. They are scaled down where the markup indicates a boilerplate boundary.
_ADJACENT = 0.4
_SIBLINGS = 0.8
_COUSINS = 0.3
_ANNOUNCED = 0.1
_CAPACITY_PER_NAT = 100


def _bin_block_features(block: Block) -> tuple[int, int]:
    link_density = 0 if block.element.in_heading else block.link_share
    return bisect(_LINK_DENSITY_BINS, link_density), bisect(
        _LENGTH_BINS, len(block.text)
    )


def _find_densest_container(blocks: list[Block]) -> range:
    """Return the block range, with headline, of the element with the most direct non-link text."""
    n_chars: Counter[int] = Counter()
    for text, link_density, element in blocks:
        n_chars[element.lineage[1]] += (
            len(text) * (1 - link_density) * (element.region != BOILERPLATE)
        )
    [(densest_id, _)] = n_chars.most_common(1)
    indices = [
        i for i, block in enumerate(blocks) if densest_id in block.element.lineage[:2]
    ]
    has_headline = indices[0] > 0 and blocks[indices[0] - 1].element.in_heading
    return range(indices[0] - has_headline, indices[-1] + 1)


def _find_detached_headline(blocks: list[Block], content_region: int) -> int | None:
    """Return the index of the heading just before the content region, unless it starts with one."""
    start = next(
        i for i, block in enumerate(blocks) if block.element.region == content_region
    )
    is_detached = start and blocks[start - 1].element.in_heading
    return start - 1 if is_detached and not blocks[start].element.in_heading else None


class BlockClassifier(NamedTuple):
    """Scores blocks using a table of content log-odds indexed by link density and length bin."""

    by_shape: list[list[float]]

    @classmethod
    def from_counts(
        cls, content: np.ndarray, boilerplate: np.ndarray
    ) -> "BlockClassifier":
        prior_counts = _PRIOR_PSEUDOCOUNT / (1 + np.exp(-_PRIOR_LOG_ODDS))
        odds = (content + prior_counts) / (
            boilerplate + _PRIOR_PSEUDOCOUNT - prior_counts
        )
        return cls(np.clip(np.log(odds), _LOWEST, _HIGHEST).tolist())

    def log_odds(self, blocks: list[Block]) -> Iterator[float]:
        content_region = max(UNMARKED, *(block.element.region for block in blocks))
        densest_range = (
            _find_densest_container(blocks) if content_region == UNMARKED else None
        )
        headline = (
            None
            if content_region == UNMARKED
            else _find_detached_headline(blocks, content_region)
        )
        for i, block in enumerate(blocks):
            if block.element.region == BOILERPLATE:
                bias = _NAMED_BOILERPLATE
            elif i == headline:
                bias = _NAMED_CONTENT
            elif densest_range is None:
                bias = (
                    _NAMED_CONTENT
                    if block.element.region == content_region
                    else _BESIDE_NAMED
                )
            else:
                bias = _IN_DENSEST if i in densest_range else _BESIDE_DENSEST
            link_bin, length_bin = _bin_block_features(block)
            yield self.by_shape[link_bin][
                length_bin
            ] + bias + _HEADING * block.element.in_heading


UNTRAINED_CLASSIFIER = BlockClassifier.from_counts(
    0 * _PRIOR_LOG_ODDS, 0 * _PRIOR_LOG_ODDS
)


def fit_block_classifier(
    pages: DataFrame, training_pages: int = TRAINING_PAGES
) -> BlockClassifier:
    """Fit on the markup-labelled blocks in a hash sample of about ``training_pages`` pages."""

    def count_feature_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, *_PRIOR_LOG_ODDS.shape), np.int64)
        for batch in slice_batches(batches, "html"):
            for html in as_strings(batch["html"]):
                for block in parse_blocks(html):
                    if block.element.region in (ARTICLE, BOILERPLATE):
                        counts[
                            int(block.element.region == BOILERPLATE),
                            *_bin_block_features(block),
                        ] += 1
        yield pa.record_batch({"cell": np.arange(counts.size), "n": counts.ravel()})

    bucket = F.pmod(F.xxhash64("page_id", "url"), F.lit(max(1, pages.count())))
    sample_df = pages.filter(bucket < training_pages).select(
        text_or_empty("html").alias("html")
    )
    counts_df = (
        sample_df.mapInArrow(count_feature_bins, "cell BIGINT, n BIGINT")
        .groupBy("cell")
        .sum("n")
    )
    totals = np.zeros(2 * _PRIOR_LOG_ODDS.size)
    for cell, n in counts_df.collect():
        totals[cell] = n
    return BlockClassifier.from_counts(*totals.reshape(2, *_PRIOR_LOG_ODDS.shape))


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    is_boilerplate = [block.element.region == BOILERPLATE for block in blocks]
    last_index: dict[tuple[float, int], int] = {}
    for i, block in enumerate(blocks):
        _, parent, grandparent = block.element.lineage
        for group in ((_ADJACENT, 0), (_SIBLINGS, parent), (_COUSINS, grandparent)):
            if (prev := last_index.get(group)) is not None:
                cost = group[0] * (
                    1 if is_boilerplate[prev] == is_boilerplate[i] else _ANNOUNCED
                )
                yield prev, i, round(cost * _CAPACITY_PER_NAT)
            last_index[group] = i


def extract_page_text(
    html: str, classifier: BlockClassifier = UNTRAINED_CLASSIFIER
) -> str:
    """Return the content blocks of a page, joined by blank lines."""
    if not (blocks := parse_blocks(html)):
        return ""
    terminal_capacities = [
        round(logit * _CAPACITY_PER_NAT) for logit in classifier.log_odds(blocks)
    ]
    is_content = find_source_side(terminal_capacities, _smoothness_edges(blocks))
    return "\n\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = UNTRAINED_CLASSIFIER
) -> DataFrame:
    """Map each ``page_id, url, html`` row to ``page_id, url`` and the extracted article ``text``.

    Character references are decoded, whitespace and line breaks within a block collapse to a single
    space, and blocks are joined by blank lines. The text includes the headline. No shuffle occurs.

    Null or empty HTML and pages without content yield an empty string. Malformed markup is parsed
    on a best-effort basis, with no length or depth limit. Null ids, null URLs and duplicate rows
    are preserved. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = pa.array(
                [
                    extract_page_text(html, classifier)
                    for html in as_strings(batch["html"])
                ]
            )
            yield batch.drop_columns("html").append_column("text", texts)

    input_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return input_df.mapInArrow(
        extract_partition, "page_id BIGINT, url STRING, text STRING"
    )
