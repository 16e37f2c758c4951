"""Extract the main text of web pages by rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density.
The second pass propagates labels to ambiguous blocks from their nearest good or bad neighbours.
Markup is used when available: menus, footers and similar elements are treated as boilerplate, and
the boundaries of the article element count as good neighbours for the blocks inside it.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.html_blocks import HEADING_TAGS, Block, split_blocks
from cupel.llm.page_layout import find_headline_container, classify_layout
from cupel.llm.rows import sanitize_utf8

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
SHORT = "short"

_STOP_WORD_LANGUAGES = (
    "dutch english french german italian portuguese russian spanish swedish".split()
)


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    stop_words: frozenset[str]
    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.08
    high_stop_density: float = 0.18


def default_rules(languages: Iterable[str] = _STOP_WORD_LANGUAGES) -> BlockRules:
    """Build rules from Spark's default stop words. Requires an active SparkSession."""
    from pyspark.ml.feature import StopWordsRemover

    return BlockRules(
        frozenset().union(*map(StopWordsRemover.loadDefaultStopWords, languages))
    )


def extract_main_text(
    pages: DataFrame, rules: BlockRules | None = None, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's good blocks, in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed to one space. The
    whole page is parsed, however long, deeply nested or malformed. Null HTML and pages without main
    text produce an empty string. Rows are processed independently with no shuffle, so duplicate
    rows are preserved. An existing ``text`` column is overwritten. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    rules = rules or default_rules()

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), rules) for html in batch), pa.string()
        )

    return pages.withColumn("text", extract(sanitize_utf8(html_column)))


def extract_page_text(html: str, rules: BlockRules) -> str:
    blocks, regions = split_blocks(html.removeprefix("\ufeff"))
    boilerplate_mask, article_mask = classify_layout(blocks, regions, rules.long_length)
    if not any(article_mask) and (
        container := find_headline_container(blocks, boilerplate_mask)
    ):
        boilerplate_mask = [
            excluded or i not in container
            for i, excluded in enumerate(boilerplate_mask)
        ]
        if all(blocks[i].link_density <= rules.max_link_density for i in container):
            article_mask = [i in container for i in range(len(blocks))]
    if any(article_mask):
        # Drop boilerplate inside the article so it does not affect the labels of adjacent blocks.
        blocks = [
            b
            for b, in_article, excluded in zip(blocks, article_mask, boilerplate_mask)
            if in_article and not excluded
        ]
        labels = [classify_block(block, rules, in_article=True) for block in blocks]
        boundary_label = GOOD
    else:
        labels = [
            BAD if excluded else classify_block(block, rules)
            for block, excluded in zip(blocks, boilerplate_mask)
        ]
        labels = _promote_fallback_blocks(blocks, labels, boilerplate_mask, rules)
        boundary_label = BAD
    final_labels = propagate_labels(blocks, labels, boundary_label)
    return "\n\n".join(
        block.text for block, label in zip(blocks, final_labels) if label == GOOD
    )


def classify_block(block: Block, rules: BlockRules, in_article: bool = False) -> str:
    """Classify a block independently of its neighbours (first pass).

    Inside an article, low stop-word density alone (as in tables or code) does not make a block bad.
    """
    if block.link_density > rules.max_link_density:
        return SHORT if in_article and block.tag == "h1" else BAD
    if len(block.text) < rules.short_length or block.tag in HEADING_TAGS:
        return SHORT
    words = block.text.lower().split(" ")
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    return NEARLY_GOOD if stop_density >= rules.low_stop_density or in_article else BAD


def propagate_labels(
    blocks: Sequence[Block], labels: Sequence[str], boundary_label: str
) -> list[str]:
    """Resolve ambiguous labels from the nearest good or bad neighbours (second pass).

    ``boundary_label`` is the label assumed before the first block and after the last. If both
    neighbours agree, the block takes their label. Between a good and a bad neighbour, a heading
    above good text is good, and other blocks follow the neighbour that is closer in the element
    tree. On a tie, only a paragraph that is nearly good or ends a sentence is good. Inside an
    article, bad blocks are link lists, and their label spreads only to short blocks in the same
    container.
    """
    depths = [block.shared_depth for block in blocks[1:]]
    base_depth = min(depths, default=0) if boundary_label == GOOD else 0
    previous_labels = _find_previous_labels(
        labels, [base_depth, *depths], boundary_label
    )
    next_labels = reversed(
        [
            *_find_previous_labels(
                labels[::-1], [base_depth, *depths[::-1]], boundary_label
            )
        ]
    )

    def is_good(block: Block, label: str, previous: tuple, following: tuple) -> bool:
        good_depth, bad_depth = (
            max(
                (
                    depth
                    for neighbour_label, depth in (previous, following)
                    if neighbour_label == target
                ),
                default=-1,
            )
            for target in (GOOD, BAD)
        )
        if boundary_label == GOOD:
            return (
                block.tag == "h1"
                or label == NEARLY_GOOD
                or max(good_depth, base_depth) >= bad_depth
            )
        if block.tag in HEADING_TAGS and following[0] == GOOD:
            return True
        is_prose = block.tag == "p" and (
            label == NEARLY_GOOD or block.text[-1] in ".!?"
        )
        return good_depth > bad_depth or good_depth == bad_depth and is_prose

    return [
        (
            label
            if label in (GOOD, BAD)
            else GOOD if is_good(block, label, *neighbours) else BAD
        )
        for block, label, *neighbours in zip(
            blocks, labels, previous_labels, next_labels
        )
    ]


def _promote_fallback_blocks(
    blocks: Sequence[Block],
    labels: list[str],
    boilerplate_mask: Sequence[bool],
    rules: BlockRules,
) -> list[str]:
    """Promote the best available blocks to good if the page has no good block.

    In order of preference: nearly good blocks, long blocks in a language without known stop words,
    then short blocks if the page has nothing else.
    """
    long_mask = [
        not excluded and block.prose >= rules.long_length
        for block, excluded in zip(blocks, boilerplate_mask)
    ]
    label_masks = [
        [label == target for label in labels] for target in (GOOD, NEARLY_GOOD)
    ]
    best_mask = next(
        filter(any, [*label_masks, long_mask]), [BAD not in labels] * len(labels)
    )
    return [GOOD if selected else label for label, selected in zip(labels, best_mask)]


def _find_previous_labels(
    labels: Sequence[str], depths: Sequence[int], boundary_label: str
) -> Iterator[tuple[str, float]]:
    """For each block, yield the previous good or bad block's label and their common ancestor depth."""
    last_label = boundary_label
    shared_depth = float("inf")
    for label, depth in zip(labels, depths):
        shared_depth = min(shared_depth, depth)
        yield last_label, shared_depth
        if label in (GOOD, BAD):
            last_label, shared_depth = label, float("inf")
