"""Main-text extraction from web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop word density.
The second resolves blocks that were too short to classify, using their nearest good or bad
neighbours. Hints from the markup, where present, take precedence.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame

from daybeam.llm.blocks import with_batch_metrics
from daybeam.llm.columns import sanitize_text
from daybeam.llm.page_blocks import Block, parse_blocks
from daybeam.llm.stop_words import STOP_WORDS
from daybeam.schemas import LONG, STRING, build_schema

_WORD_PATTERN = re.compile(r"\w+")

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near-good"
SHORT = "short"

EXTRACTION_SCHEMA = build_schema(text=STRING, n_chars=LONG, n_blocks=LONG)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_links: float = 0.33
    max_links_in_article: float = 0.8
    min_headed_share: float = 0.3
    """The share of the page's prose that the headline's element needs to count as the article."""
    stop_words: frozenset[str] = STOP_WORDS


def _classify_block(block: Block, rules: BlockRules, in_article: bool) -> str:
    """Label a block (first pass). In a detected article, lists and formulas need no stop words."""
    if block.link_share > (
        rules.max_links_in_article if in_article else rules.max_links
    ):
        return BAD
    if "©" in block.text and not in_article:
        return BAD
    if len(block.text) < rules.short:
        return BAD if block.link_share and not in_article else SHORT
    words = _WORD_PATTERN.findall(block.text.lower())
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if stop_word_density >= rules.many_stop_words and len(block.text) >= rules.long:
        return GOOD
    return NEAR_GOOD if in_article or stop_word_density >= rules.few_stop_words else BAD


def _iter_decided_neighbours(
    labels: Sequence[str],
) -> Iterator[tuple[int | None, int | None]]:
    """Yield, for each block, the indices of the nearest good or bad blocks before and after it."""

    def find_previous_decided(indices: Sequence[int]) -> list[int | None]:
        def forward_fill(last_decided: int | None, index: int) -> int | None:
            return index if labels[index] in (GOOD, BAD) else last_decided

        return list(accumulate([None, *indices], forward_fill))[:-1]

    indices = range(len(labels))
    return zip(
        find_previous_decided(indices), reversed(find_previous_decided(indices[::-1]))
    )


def _classify_with_context(
    blocks: Sequence[Block], labels: Sequence[str], in_article: bool
) -> list[bool]:
    """Return a mask of the blocks to keep (second pass).

    The boundaries of a detected article count as good neighbours. A near-good block needs one good
    neighbour, or none if the page has no good blocks. Short blocks are resolved next: they need two
    good neighbours or one in the same container, and a heading needs the following one to be good.
    """

    def is_good(index: int | None) -> bool:
        return in_article if index is None else labels[index] == GOOD

    def should_keep_short(index: int, before: int | None, after: int | None) -> bool:
        good_neighbours = [
            neighbour for neighbour in (before, after) if is_good(neighbour)
        ]
        if blocks[index].heading:
            return is_good(after) or (in_article and index == 0)
        if in_article or len(good_neighbours) != 1:
            return bool(good_neighbours)
        return blocks[good_neighbours[0]].container == blocks[index].container != 0

    keep_near_good = in_article or GOOD not in labels
    labels = [
        (
            (GOOD if keep_near_good or any(map(is_good, neighbours)) else BAD)
            if label == NEAR_GOOD
            else label
        )
        for label, neighbours in zip(labels, _iter_decided_neighbours(labels))
    ]
    return [
        (
            should_keep_short(index, *neighbours)
            if labels[index] == SHORT
            else is_good(index)
        )
        for index, neighbours in enumerate(_iter_decided_neighbours(labels))
    ]


def _find_article_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Block]:
    """Return the article's blocks, located by markup or headline, or an empty list if not found."""

    def get_prose_length(selected: Sequence[Block]) -> float:
        body = (block for block in selected if not block.heading)
        return sum(len(block.text) * (1 - block.link_share) for block in body)

    candidates = (
        block for block in blocks if block.link_share <= rules.max_links_in_article
    )
    top_rank = max((block.standing for block in candidates), default=0)
    top_blocks = [block for block in blocks if block.standing >= top_rank]
    headline_blocks = [block for block in blocks if block.with_headline]
    is_subset = all(block.standing >= top_rank for block in headline_blocks)
    # An element with no article markup and with menus before the headline is a page-level wrapper.
    is_distinct = top_rank or any(block.heading for block in headline_blocks[:1])
    if (
        is_subset
        and is_distinct
        and get_prose_length(headline_blocks)
        > rules.min_headed_share * get_prose_length(top_blocks)
    ):
        return headline_blocks
    return top_blocks if top_rank else []


def _extract_page_text(html: str, rules: BlockRules) -> tuple[str, int, int]:
    page_blocks = parse_blocks(html)
    article_blocks = _find_article_blocks(page_blocks, rules)
    blocks = article_blocks or page_blocks
    in_article = bool(article_blocks)
    labels = [_classify_block(block, rules, in_article) for block in blocks]
    paragraphs = [
        block.text
        for block in compress(
            blocks, _classify_with_context(blocks, labels, in_article)
        )
    ]
    text = "\n".join(paragraphs)
    return text, len(text), len(paragraphs)


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_col: str = "html"
) -> DataFrame:
    """Add each page's main `text`, along with `n_chars` and `n_blocks`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Pages are parsed in full, even if the markup is malformed. A
    null page, or one with no main content, gives an empty string. No shuffle is needed: duplicate
    rows are preserved, empty input stays empty, and existing columns with these names are replaced.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[dict[str, tuple]]:
        for batch in batches:
            rows = [_extract_page_text(html, rules) for html in batch.to_pylist()]
            yield dict(zip(EXTRACTION_SCHEMA.names, zip(*rows)))

    return with_batch_metrics(
        pages, sanitize_text(html_col), EXTRACTION_SCHEMA, extract_batches
    )
