"""Identify boilerplate and article blocks from a page's markup."""

import re
from collections.abc import Iterable, Sequence
from itertools import accumulate

from cupel.llm.html_blocks import (
    ARTICLE,
    CONTENT,
    FORM,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    Block,
    Region,
)

# Comment section headings and advert labels in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader )?(comments|responses|replies|kommentare|commentaires|comentarios)"
    r"( \(\d+\))?:?|leave a (comment|reply)"
)
_ADVERT_LABELS = frozenset(
    "advertisement sponsored anzeige publicité publicidad".split()
)


def classify_layout(
    blocks: Sequence[Block], regions: Sequence[Region], long_length: int
) -> tuple[list[bool], list[bool]]:
    """Return two per-block masks: one flagging boilerplate and one flagging the article."""
    boilerplate_mask = _flag_boilerplate(blocks, regions, long_length)
    headline_mask = [
        block.tag == "h1" and not excluded
        for block, excluded in zip(blocks, boilerplate_mask)
    ]
    prose_lengths = _Totals(
        0 if excluded else block.prose
        for block, excluded in zip(blocks, boilerplate_mask)
    )
    article_regions = _find_article_regions(
        regions, prose_lengths, _Totals(headline_mask)
    )

    # Article elements without a headline, inside or beside the main one, are comments and teasers.
    min_length = sum(prose_lengths[region] for region in article_regions) / 2
    article_ids = set(map(id, article_regions))
    minor_articles = (
        r
        for r in regions
        if r.kind == ARTICLE
        and id(r) not in article_ids
        and prose_lengths[r] < min_length
    )
    if article_regions and article_regions[0].kind == ARTICLE:
        boilerplate_mask = list(
            map(max, boilerplate_mask, _flag_covered_blocks(blocks, minor_articles))
        )

    article_mask = _flag_covered_blocks(blocks, article_regions)
    if article_regions and not any(map(min, article_mask, headline_mask)):
        preceding_headlines = [
            i for i in range(article_mask.index(True)) if headline_mask[i]
        ]
        if preceding_headlines and not blocks[preceding_headlines[-1]].link_density:
            article_mask[preceding_headlines[-1]] = True
    return boilerplate_mask, article_mask


def find_headline_container(
    blocks: Sequence[Block], boilerplate_mask: Sequence[bool]
) -> range:
    """Return the block range of the smallest element with the headline and most of the prose.

    Used for pages whose markup declares no article. The headline is the first ``h1``, or the only
    heading of the highest level. Prose outside the container, such as unmarked comments, is not
    main text. Returns an empty range if there is no headline or the container is the whole page.
    """
    content_indices = [i for i, excluded in enumerate(boilerplate_mask) if not excluded]
    prose_lengths = {i: blocks[i].prose for i in content_indices}
    headings = sorted(
        (blocks[i].tag, i)
        for i in content_indices
        if blocks[i].tag in HEADING_TAGS and prose_lengths[i]
    )
    top_tag, start = headings[0] if headings else (None, 0)
    if top_tag != "h1" and [tag for tag, _ in headings].count(top_tag) != 1:
        return range(0)
    depths = [-1, *(block.shared_depth for block in blocks[1:]), -1]
    stop = start + 1
    prose_needed = (sum(prose_lengths.values()) - prose_lengths[start]) / 2
    while prose_needed >= 0 and (depth := max(depths[start], depths[stop])) >= 0:
        while depths[start] >= depth:
            start -= 1
            prose_needed -= prose_lengths.get(start, 0)
        while depths[stop] >= depth:
            prose_needed -= prose_lengths.get(stop, 0)
            stop += 1
    return range(start, stop) if stop - start < len(blocks) else range(0)


def _flag_boilerplate(
    blocks: Sequence[Block], regions: Sequence[Region], long_length: int
) -> list[bool]:
    prose_lengths = _Totals(block.prose for block in blocks)
    headline_counts = _Totals(block.tag == "h1" for block in blocks)
    long_block_counts = _Totals(block.prose >= long_length for block in blocks)
    main_candidates = (
        (i, region.stop)
        for i, region in enumerate(regions)
        if region.kind == MAIN or region.kind == ARTICLE and headline_counts[region]
    )
    main_index, main_stop = next(main_candidates, (0, 0))

    def is_page_wrapper(index: int, region: Region) -> bool:
        """Detect a page-level wrapper, such as one named after its sidebar or a page-wide form."""
        if index < main_index and region.stop >= main_stop:
            return 2 * prose_lengths[region] > prose_lengths.all
        has_most_prose = (
            2 * prose_lengths[region] > prose_lengths.all
            and long_block_counts[region] > 0
        )
        return has_most_prose and (headline_counts[region] > 0 or region.kind == FORM)

    non_wrappers = [
        region for i, region in enumerate(regions) if not is_page_wrapper(i, region)
    ]
    content_mask = _flag_covered_blocks(
        blocks, (r for r in regions if r.kind in (ARTICLE, MAIN, CONTENT))
    )
    header_mask = _flag_covered_blocks(
        blocks, (r for r in non_wrappers if r.kind == HEADER)
    )
    excluded_region_mask = _flag_covered_blocks(
        blocks, (r for r in non_wrappers if r.kind in (FURNITURE, FORM))
    )
    boilerplate_mask = []
    seen_main_text = False
    in_comments = False
    for block, in_content, in_header, in_excluded_region in zip(
        blocks, content_mask, header_mask, excluded_region_mask
    ):
        is_heading = block.tag in HEADING_TAGS
        excluded = in_excluded_region or in_header and not (in_content and is_heading)
        if (
            seen_main_text
            and is_heading
            and not excluded
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            in_comments = True
        seen_main_text = seen_main_text or not excluded and block.prose >= long_length
        boilerplate_mask.append(
            excluded or in_comments or block.text[:20].lower() in _ADVERT_LABELS
        )
    return boilerplate_mask


def _find_article_regions(
    regions: Sequence[Region], prose_lengths: "_Totals", headline_counts: "_Totals"
) -> list[Region]:
    """Return the regions marked up as the article that have a headline or enough prose.

    Markup alone is unreliable because teasers and comments use the same tag.
    """
    for kind in (ARTICLE, MAIN, CONTENT):
        candidates = [
            region
            for region in regions
            if region.kind == kind and prose_lengths[region]
        ]
        if kind != CONTENT and (
            with_headline := [
                region for region in candidates if headline_counts[region]
            ]
        ):
            return with_headline
        max_length = max((prose_lengths[region] for region in candidates), default=0)
        if max_length * (2 if kind == CONTENT else 3) > prose_lengths.all:
            return [
                region
                for region in candidates
                if 4 * prose_lengths[region] >= max_length
            ]
    return []


class _Totals:
    """Prefix sums of a per-block value, giving the total for any region in constant time."""

    def __init__(self, values: Iterable[float]):
        self._before = [0, *accumulate(values)]
        self.all = self._before[-1]

    def __getitem__(self, region: Region) -> float:
        return self._before[region.stop] - self._before[region.first]


def _flag_covered_blocks(
    blocks: Sequence[Block], regions: Iterable[Region]
) -> list[bool]:
    deltas = [0] * (len(blocks) + 1)
    for region in regions:
        deltas[region.first] += 1
        deltas[region.stop] -= 1
    return [count > 0 for count in accumulate(deltas[:-1])]
