"""Extract the main text of web pages by two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density. The second pass
resolves undecided blocks from the labels of their nearest decided neighbours.

Both passes consider every block on the page. Menus, forms, comments and the like are boilerplate. An `article` or
`main` element is only a hint: it favours the undecided blocks inside it and never penalizes a block outside it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from stationcast.llm.common.tasks import apply_to_slices, sanitize_text
from stationcast.llm.web.blocks import HEADINGS, TextBlock, split_blocks

# The most common function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or that the they this to was we with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von wird zu
    au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    al como con del el es las lo los más no para pero por su una y
    """.split())

# Elements that contain authored text, as opposed to layout elements.
_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)


class BlockLabel(Enum):
    CONTENT = auto()
    BOILERPLATE = auto()
    # Undecided: LIKELY resembles prose but is not long enough to be certain, and SHORT is too short to classify.
    LIKELY = auto()
    SHORT = auto()
    # Also undecided, but boilerplate unless the markup suggests content: it may be code, a table or another language.
    DOUBTFUL = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters. Stop-word densities are fractions of the word count, and assume stop lists of a few
    dozen words.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` extracted from `html`, and code point count `n_chars`.

    Null HTML and pages without content produce empty text. Each page is parsed in full and independently, so
    duplicate rows produce duplicate results and no shuffle is needed.
    """
    extracted_df = pages.select(
        "page_id", "url", html_to_main_text("html", rules).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def html_to_main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Return the content blocks of `html` in document order, joined by newlines."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                "\n".join(extract_content_blocks(page, rules))
                for page in pages.to_pylist()
            ],
            pa.string(),
        )

    return apply_to_slices(sanitize_text(html), extract_batch, "string")


def extract_content_blocks(page: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each content block in a page."""
    blocks = split_blocks(page)
    labels = [classify_block(block, rules) for block in blocks]
    content = _select_content(blocks, labels, rules)
    if (
        BlockLabel.CONTENT not in labels
        and (unwrapped_blocks := _unwrap_title_blocks(blocks)) != blocks
    ):
        labels = [classify_block(block, rules) for block in unwrapped_blocks]
        if BlockLabel.CONTENT in labels or not content:
            return _select_content(unwrapped_blocks, labels, rules)
    return content


def classify_block(block: TextBlock, rules: BlockRules) -> BlockLabel:
    """Assign a block its first-pass label. The same rules apply inside and outside an article."""
    if block.place.furniture or block.link_density > max(
        rules.max_link_density, rules.max_link_density_in_article
    ):
        return BlockLabel.BOILERPLATE
    if block.link_density > rules.max_link_density or (
        "©" in block.text and len(block.text) < rules.long_length
    ):
        return BlockLabel.DOUBTFUL
    if len(block.text) < rules.short_length:
        return BlockLabel.SHORT
    words = block.text.lower().replace(",", "").replace(".", "").split(" ")
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return BlockLabel.CONTENT
    return (
        BlockLabel.LIKELY
        if block.place.tag == "p" or stop_density >= rules.low_stop_density
        else BlockLabel.DOUBTFUL
    )


def _select_content(
    blocks: list[TextBlock], labels: list[BlockLabel], rules: BlockRules
) -> list[str]:
    """Resolve undecided labels and return the text of the content blocks.

    If the first pass found no content, the longest LIKELY block is promoted to seed label propagation.
    """
    has_content = BlockLabel.CONTENT in labels
    labels = [
        (
            _reclassify_doubtful(block, rules, has_content)
            if label is BlockLabel.DOUBTFUL
            else label
        )
        for block, label in zip(blocks, labels)
    ]
    likely_indices = [i for i, label in enumerate(labels) if label is BlockLabel.LIKELY]
    if likely_indices and not has_content:
        labels[max(likely_indices, key=lambda i: len(blocks[i].text))] = (
            BlockLabel.CONTENT
        )
    regions = _assign_regions(blocks, labels)
    for i in _find_region_seeds(blocks, labels, regions):
        labels[i] = BlockLabel.CONTENT
    # Drop boilerplate elements inside a region, such as advertisements, so they do not split the surrounding text.
    keep_mask = [
        not (region and block.place.furniture) for block, region in zip(blocks, regions)
    ]
    blocks, labels, regions = (
        list(compress(values, keep_mask)) for values in (blocks, labels, regions)
    )
    return [
        block.text
        for block, label in zip(blocks, _propagate_labels(blocks, labels, regions))
        if label is BlockLabel.CONTENT
    ]


def _reclassify_doubtful(
    block: TextBlock, rules: BlockRules, has_content: bool
) -> BlockLabel:
    """Keep a DOUBTFUL block in `article` or `main` undecided if it is authored text or the page has no content yet."""
    if not (block.place.article or block.place.in_main) or (
        has_content and block.place.tag not in _TEXT_TAGS
    ):
        return BlockLabel.BOILERPLATE
    return (
        BlockLabel.SHORT if len(block.text) < rules.short_length else BlockLabel.LIKELY
    )


def _unwrap_title_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """Clear the boilerplate marker on blocks in the same boilerplate element as the last `h1`, e.g. a wrapping form."""
    wrapper_ids = [
        block.place.furniture for block in blocks if block.place.tag == "h1"
    ][-1:]
    return [
        (
            replace(block, place=block.place._replace(furniture=0))
            if block.place.furniture in wrapper_ids
            else block
        )
        for block in blocks
    ]


def _assign_regions(blocks: list[TextBlock], labels: list[BlockLabel]) -> list[int]:
    """Return each block's region id: its article id, -1 for the rest of `main`, or 0 for no region.

    Blocks in a teaser get no region. An article is a teaser if its first heading is a link and all of the page's
    CONTENT blocks are elsewhere.
    """
    content_article_ids = {
        block.place.article
        for block, label in zip(blocks, labels)
        if label is BlockLabel.CONTENT
    }
    first_headings = {
        block.place.article: block
        for block in reversed(blocks)
        if block.place.tag in HEADINGS
    }
    linked_article_ids = {
        article_id
        for article_id, heading in first_headings.items()
        if article_id and heading.place.in_link
    }
    teaser_ids = (
        linked_article_ids - content_article_ids if content_article_ids else set()
    )
    return [
        (
            0
            if block.place.article in teaser_ids
            else block.place.article or -block.place.in_main
        )
        for block in blocks
    ]


def _find_region_seeds(
    blocks: list[TextBlock], labels: list[BlockLabel], regions: list[int]
) -> list[int]:
    """Return the index of the longest LIKELY block in each region that has no CONTENT block."""
    excluded_regions = {
        0,
        *(
            region
            for region, label in zip(regions, labels)
            if label is BlockLabel.CONTENT
        ),
    }
    likely_indices = (
        i
        for i, label in enumerate(labels)
        if label is BlockLabel.LIKELY and regions[i] not in excluded_regions
    )
    return list(
        {
            regions[i]: i
            for i in sorted(likely_indices, key=lambda i: len(blocks[i].text))
        }.values()
    )


def _propagate_labels(
    blocks: list[TextBlock], labels: list[BlockLabel], regions: list[int]
) -> list[BlockLabel]:
    """Run the second pass, resolving undecided blocks from their neighbours.

    A LIKELY block becomes content if there is content on either side. Next, a SHORT heading inherits the label that
    follows it. Any other SHORT block needs content on both sides, or on one side if it is in a region or a paragraph.
    """
    for undecided_label in (BlockLabel.LIKELY, BlockLabel.SHORT):
        content_before = _is_preceded_by_content(labels, regions)
        content_after = _is_preceded_by_content(labels[::-1], regions[::-1])[::-1]
        for i, block in enumerate(blocks):
            if labels[i] is not undecided_label:
                continue
            if undecided_label is BlockLabel.SHORT and block.place.tag in HEADINGS:
                is_content = content_after[i] or (
                    regions[i] and block.place.tag == "h1"
                )
            elif (
                undecided_label is BlockLabel.LIKELY
                or regions[i]
                or (block.place.tag == "p" and not block.link_density)
            ):
                is_content = content_before[i] or content_after[i]
            else:
                is_content = content_before[i] and content_after[i]
            labels[i] = BlockLabel.CONTENT if is_content else BlockLabel.BOILERPLATE
    return labels


def _is_preceded_by_content(labels: list[BlockLabel], regions: list[int]) -> list[bool]:
    """Return whether the last decided label before each block is CONTENT.

    For a block inside a region, the region boundary also counts as content.
    """
    flags = []
    prev_label = BlockLabel.BOILERPLATE
    prev_region = 0
    for label, region in zip(labels, regions):
        flags.append(prev_label is BlockLabel.CONTENT or region not in (0, prev_region))
        if label in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE):
            prev_label, prev_region = label, region
    return flags
