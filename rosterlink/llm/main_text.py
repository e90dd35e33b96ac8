"""Extract the main text of web pages with a two-pass, rule-based block classifier.

See Pomikalek, "Removing Boilerplate and Duplicate Content from Web Corpora", 2011. The first pass
classifies each block by its length, link density and stop-word density. The second resolves the
undecided blocks from their nearest good or bad neighbours, so the output is seeded by blocks that
are good on text alone. Comments and notices also look like prose, so markup can exclude a block
that is inside a boilerplate element or outside the element containing most of the prose.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlink.llm.html_blocks import Block, Element, Region, parse_blocks
from rosterlink.llm.tasks import build_arrow_table, with_text_columns
from rosterlink.llm.texts import to_utf8_bytes

# The most common function words of English, German, French and Spanish, in that order.
STOP_WORDS = frozenset(
    """a about all an and are as at be been but by can for from had has have he her his i if in is
    it its more not of on or she so than that the their there they this to was we were what when
    which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für
    hat ich im ist mit nach nicht noch oder sich sie sind um und von war werden wie wir wird zu zum
    à au aux avec ce ces cette dans de du elle en est et il ils je la le les mais ne nous ou par pas
    plus pour que qui sa se ses son sont sur un une vous
    al como con del el ella esta este fue ha las lo los más no o para pero por sin sobre su sus una
    y""".split()
)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote p pre".split()) | _HEADINGS

# When locating the main content, text that is marked up as the article is weighted by this factor.
_MARKED_WEIGHT = 3

_EXTRACTED_TEXT_SCHEMA = pa.schema({"text": pa.string(), "n_chars": pa.int64()})


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    UNCLEAR = auto()


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, and densities range from 0 to 1."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.5
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        blocks = [
            block
            for block in _unflag_page_wrappers(parse_blocks(html))
            if not block.furniture
        ]
        labelled, is_bounded = _select_main_region(
            list(zip(blocks, map(self.label, blocks)))
        )
        return " ".join(
            block.text
            for block in _classify_by_context(_with_seed(labelled), is_bounded)
        )

    def label(self, block: Block) -> Label:
        """Classify a block without considering its neighbours (first pass)."""
        if block.link_density > self.max_link_density:
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.UNCLEAR
        words = block.text.lower().replace(",", "").replace(".", "").split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            1, len(words)
        )
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return Label.GOOD
        if stop_density >= self.low_stop_density:
            return Label.NEARLY_GOOD
        # Valid content can also lack stop words, e.g. tables, code and other languages.
        return Label.UNCLEAR if block.region or block.tag in _PROSE_TAGS else Label.BAD


LabelledBlocks = list[tuple[Block, Label]]


def extract_main_text(
    pages: DataFrame, html_column: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add ``text`` (the article's blocks joined by spaces in page order) and its length ``n_chars``.

    Null, empty and boilerplate-only pages produce empty text. Long pages are not truncated, and
    unclosed tags are closed as a browser would. All rows are returned, including duplicates, and an
    empty input gives an empty result. Existing ``text`` and ``n_chars`` columns are replaced.
    """

    def extract_batch(batch: pa.Array) -> pa.Table:
        texts = [
            rules.main_text(html.decode(errors="replace"))
            for html in to_utf8_bytes(batch)
        ]
        return build_arrow_table(_EXTRACTED_TEXT_SCHEMA, texts, list(map(len, texts)))

    return with_text_columns(pages, html_column, extract_batch, _EXTRACTED_TEXT_SCHEMA)


def _unflag_page_wrappers(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate flag for a ``form`` or ``div`` that contains the headline and most of
    the text. Such an element wraps the page, whatever its name suggests."""
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.furniture] += len(block.text) * (1 - block.link_density)
    wrapper = max(text_lengths, key=text_lengths.get, default=None)
    wrapped_blocks = [block for block in blocks if block.furniture is wrapper]
    if (
        wrapper
        and wrapper.tag in ("div", "form")
        and any(block.tag == "h1" for block in wrapped_blocks)
    ):
        for block in wrapped_blocks:
            block.furniture = None
    return blocks


def _select_main_region(labelled: LabelledBlocks) -> tuple[LabelledBlocks, bool]:
    """Return the blocks of the main region, and whether markup tightly bounds that region.

    Finds the sibling blocks with the most text, ignoring bad blocks, and selects their marked-up
    region. Falls back to their nearest ancestor containing a headline, then to the whole page.
    """
    candidates = [block for block, label in labelled if label is not Label.BAD]
    text_lengths = Counter()
    headlines = [block for block in candidates if block.tag == "h1"]
    headline_region = max((block.region for block in headlines), default=Region.PAGE)
    for block in candidates:
        if block.region >= headline_region:
            weight = (_MARKED_WEIGHT if block.region else 1) * (
                block.tag not in _HEADINGS
            )
            text_lengths[block.parent, block.region] += weight * len(block.text)
    parent, region = max(
        text_lengths, key=text_lengths.get, default=(None, Region.PAGE)
    )
    if region:
        return [pair for pair in labelled if pair[0].region >= region], True
    ancestors = _get_ancestors(parent)
    ancestor_levels = _find_nearest_ancestors(
        ancestors, [block.parent for block, _ in labelled]
    )
    level = min(
        (ancestor_levels[block.parent] for block in headlines), default=len(ancestors)
    )
    selected = [pair for pair in labelled if ancestor_levels[pair[0].parent] <= level]
    return selected, level == 0 and len(selected) < len(labelled)


def _get_ancestors(element: Element | None) -> list[Element | None]:
    ancestors = [element]
    while ancestors[-1]:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _find_nearest_ancestors(
    ancestors: list[Element | None], elements: list[Element | None]
) -> dict:
    """Map each element to the index in ``ancestors`` of itself or its nearest ancestor."""
    levels = {element: level for level, element in enumerate(ancestors)}
    for element in elements:
        visited = []
        while element not in levels:
            visited.append(element)
            element = element.parent
        levels.update(dict.fromkeys(visited, levels[element]))
    return levels


def _with_seed(labelled: LabelledBlocks) -> LabelledBlocks:
    """Promote the best undecided block to good if the page has no good block."""

    def rank_key(block: Block, label: Label) -> tuple:
        return label is Label.NEARLY_GOOD, block.tag in _PROSE_TAGS, len(block.text)

    undecided = [pair for pair in labelled if pair[1] is not Label.BAD]
    if not undecided or any(label is Label.GOOD for _, label in labelled):
        return labelled
    seed, _ = max(undecided, key=lambda pair: rank_key(*pair))
    return [
        (block, Label.GOOD if block is seed else label) for block, label in labelled
    ]


def _classify_by_context(labelled: LabelledBlocks, is_bounded: bool) -> list[Block]:
    """Return the good blocks, plus undecided blocks accepted based on context (second pass).

    A block with only one good neighbour is kept if it is nearly good, is a heading above that
    neighbour, or shares a parent or bounded region with it. Subheadings with no good neighbour
    below are dropped if a bad block follows. In a bounded region, the headline and nearly good
    blocks need no good neighbour.
    """
    prev_good_blocks = _find_previous_good_blocks(labelled)
    next_good_blocks = _find_previous_good_blocks(labelled[::-1])[::-1]
    next_labels = [label for _, label in labelled[1:]] + [
        Label.UNCLEAR if is_bounded else Label.BAD
    ]
    content_blocks = []
    for (block, label), prev_good, next_good, next_label in zip(
        labelled, prev_good_blocks, next_good_blocks, next_labels
    ):
        if label in (Label.GOOD, Label.BAD):
            is_content = label is Label.GOOD
        elif not (prev_good or next_good):
            is_content = is_bounded and (
                block.tag == "h1" or label is Label.NEARLY_GOOD
            )
        elif next_good and (prev_good or block.tag in _HEADINGS):
            is_content = True
        elif block.tag in _HEADINGS and block.tag != "h1" and next_label is Label.BAD:
            is_content = False
        else:
            same_container = (
                is_bounded or (prev_good or next_good).parent is block.parent
            )
            is_content = same_container or label is Label.NEARLY_GOOD
        if is_content:
            content_blocks.append(block)
    return content_blocks


def _find_previous_good_blocks(labelled: LabelledBlocks) -> list[Block | None]:
    """For each block, return the nearest preceding decided block if it is good, otherwise None."""
    prev_good, prev_good_blocks = None, []
    for block, label in labelled:
        prev_good_blocks.append(prev_good)
        if label in (Label.GOOD, Label.BAD):
            prev_good = block if label is Label.GOOD else None
    return prev_good_blocks
