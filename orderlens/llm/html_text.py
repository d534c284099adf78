"""Extract the main text of web pages using two-pass, rule-based block classification.

The first pass labels each block by its length, link density and stop-word density. The second
resolves ambiguous blocks from their nearest good or bad neighbours. See Pomikálek, "Removing
Boilerplate and Duplicate Content from Web Corpora" (2011).

Adverts, notices and reader comments are also prose, so density thresholds can't detect them. Blocks
that the markup identifies as boilerplate are therefore removed before the second pass. When the
markup delimits the article, its boundaries count as good neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import make_batched_udf
from orderlens.llm.html_blocks import TextBlock, Element, parse_html_blocks
from orderlens.llm.stop_words import STOP_WORDS

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id, role or itemprop that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo recommended related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_KEYWORD_ATTRIBUTES = ("class", "id", "role", "itemprop")
_KEYWORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_TERMINATORS = tuple(".!?…。\"'”’)")


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    NOT_PROSE = auto()


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 150
    max_link_density: float = 0.5
    prose_link_density: float = 0.25
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: TextBlock) -> BlockLabel:
        length = len(block.text)
        if block.link_chars > self.max_link_density * length:
            return BlockLabel.BAD
        if length < self.short_length:
            return BlockLabel.SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_density < self.low_stop_density:
            return BlockLabel.NOT_PROSE
        has_few_links = block.link_chars <= self.prose_link_density * length
        is_good = (
            has_few_links
            and stop_density >= self.high_stop_density
            and length >= self.long_length
        )
        return BlockLabel.GOOD if is_good else BlockLabel.NEAR_GOOD


def extract_main_text(
    pages_df: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Replace ``html`` with ``text`` (one article block per line) and its length, ``n_chars``.

    Each row is processed independently and in full, without a shuffle, so duplicate rows are
    preserved and empty input gives empty output. Null HTML or a page with no article yields an
    empty string. Other columns pass through; existing ``text`` and ``n_chars`` are overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, thresholds) for html in html_batch.to_pylist()],
            pa.string(),
        )

    text = make_batched_udf(pages_df.sparkSession, extract_batch, "string")("html")
    extracted_df = pages_df.withColumn("text", text).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text of a single page."""
    blocks, elements = parse_html_blocks(html)
    labels = [thresholds.label(block) for block in blocks]
    indices, is_delimited = _PageLayout(blocks, labels, elements).article()
    blocks, labels = [blocks[i] for i in indices], [labels[i] for i in indices]
    if not is_delimited:
        labels = _relabel_without_landmarks(blocks, labels, thresholds)
    boundary_label = BlockLabel.GOOD if is_delimited else BlockLabel.BAD
    prev_labels = _forward_fill_labels(labels, boundary_label)
    next_labels = _forward_fill_labels(labels[::-1], boundary_label)[::-1]
    labelled_blocks = zip(blocks, labels, prev_labels, next_labels)
    return "\n".join(
        block.text
        for block, *context in labelled_blocks
        if _should_keep_block(block, *context)
    )


def _relabel_without_landmarks(
    blocks: list[TextBlock], labels: list[BlockLabel], thresholds: BlockThresholds
) -> list[BlockLabel]:
    """Apply stricter labels to a page whose markup doesn't delimit the article.

    If no block is labelled good, the longest candidate block is promoted to good.
    """
    strict_labels = [
        BlockLabel.BAD if "©" in block.text and label is not BlockLabel.GOOD else label
        for block, label in zip(blocks, labels)
    ]
    candidates = [
        i
        for i, label in enumerate(strict_labels)
        if label is BlockLabel.NEAR_GOOD
        or (
            label is BlockLabel.NOT_PROSE
            and len(blocks[i].text) >= thresholds.long_length
        )
    ]
    if candidates and BlockLabel.GOOD not in strict_labels:
        strict_labels[max(candidates, key=lambda i: len(blocks[i].text))] = (
            BlockLabel.GOOD
        )
    return strict_labels


def _forward_fill_labels(
    labels: Sequence[BlockLabel], boundary_label: BlockLabel
) -> list[BlockLabel]:
    """Return the last good or bad label before each block; near-good overrides an earlier bad."""

    def propagate(acc: BlockLabel, label: BlockLabel) -> BlockLabel:
        overrides_bad = label is BlockLabel.NEAR_GOOD and acc is BlockLabel.BAD
        return (
            label
            if overrides_bad or label in (BlockLabel.GOOD, BlockLabel.BAD)
            else acc
        )

    return list(accumulate(labels, propagate, initial=boundary_label))[:-1]


def _should_keep_block(
    block: TextBlock, label: BlockLabel, prev_label: BlockLabel, next_label: BlockLabel
) -> bool:
    if label in (BlockLabel.GOOD, BlockLabel.BAD):
        return label is BlockLabel.GOOD
    if BlockLabel.GOOD not in (prev_label, next_label):
        return False
    if label is BlockLabel.NEAR_GOOD or BlockLabel.BAD not in (prev_label, next_label):
        return True
    # At the article boundary, keep headings that precede good content, and complete sentences.
    return (
        next_label is BlockLabel.GOOD
        if block.tag in _HEADING_TAGS
        else block.text.endswith(_SENTENCE_TERMINATORS)
    )


class _PageLayout:
    """Identifies article and boilerplate blocks from a page's element structure."""

    def __init__(
        self, blocks: list[TextBlock], labels: list[BlockLabel], elements: list[Element]
    ):
        self._blocks = blocks
        self._named = [
            (element, _get_element_keywords(element)) for element in elements
        ]
        self._headlines = [0, *accumulate(block.tag == "h1" for block in blocks)]
        prose_lengths = [
            len(block.text) * (label in (BlockLabel.GOOD, BlockLabel.NEAR_GOOD))
            for block, label in zip(blocks, labels)
        ]
        self._furniture = self._find_furniture([0, *accumulate(prose_lengths)])
        self._prose = [
            0,
            *accumulate(
                n * (not is_boilerplate)
                for n, is_boilerplate in zip(prose_lengths, self._furniture)
            ),
        ]

    def article(self) -> tuple[list[int], bool]:
        """Return the indices of candidate article blocks and whether the markup delimits them."""
        for elements, min_prose_fraction in self._landmarks():
            if not elements:
                continue
            in_landmark = self._covered(elements)
            indices = [
                i
                for i, is_boilerplate in enumerate(self._furniture)
                if in_landmark[i] and not is_boilerplate
            ]
            prose_chars = sum(self._prose[i + 1] - self._prose[i] for i in indices)
            if indices and prose_chars >= min_prose_fraction * self._prose[-1]:
                return indices, True
        return [
            i for i, is_boilerplate in enumerate(self._furniture) if not is_boilerplate
        ], False

    def _landmarks(self) -> Iterable[tuple[list[Element], float]]:
        """Yield candidate article containers in priority order, with the prose fraction needed."""
        elements = [
            element for element, _ in self._named if element.tag not in ("", "body")
        ]
        articles = [element for element in elements if element.tag == "article"]
        yield [
            element
            for element in articles
            if _sum_within_element(self._headlines, element)
        ], 0
        yield articles, 0.3
        h1_containers = (
            element
            for element in elements
            if _sum_within_element(self._headlines, element)
        )
        candidates = [
            e
            for e in h1_containers
            if e.stop - e.start > 1 and _sum_within_element(self._prose, e)
        ]
        yield [e for e in candidates[:1] if e.stop - e.start < len(self._blocks)], 0.4
        yield [element for element in elements if element.tag == "main"], 0.3
        yield [
            element for element, keywords in self._named if keywords & _ARTICLE_KEYWORDS
        ], 0.5

    def _find_furniture(self, prose_prefix_sums: list[int]) -> list[bool]:
        """Flag boilerplate blocks, ignoring boilerplate markup that wraps the article itself."""
        main_mask = self._covered(
            e for e, _ in self._named if e.tag in ("article", "main")
        )
        title_mask = [
            in_main and block.tag == "h1"
            for in_main, block in zip(main_mask, self._blocks)
        ]
        title_prefix_sums = (
            [0, *accumulate(title_mask)] if any(title_mask) else self._headlines
        )
        boilerplate_elements = (
            element
            for element, keywords in self._named
            if element.tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_KEYWORDS
            if not (
                _sum_within_element(title_prefix_sums, element)
                and 2 * _sum_within_element(prose_prefix_sums, element)
                > prose_prefix_sums[-1]
            )
        )
        return [
            is_boilerplate and not is_title
            for is_boilerplate, is_title in zip(
                self._covered(boilerplate_elements), title_mask
            )
        ]

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        depth_deltas = [0] * (len(self._blocks) + 1)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.stop] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _sum_within_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.stop] - prefix_sums[element.start]


def _get_element_keywords(element: Element) -> set[str]:
    """Return the keywords in an element's class, id, role and itemprop attributes.

    ``<body>`` is skipped because its attributes describe the whole site.
    """
    if not element.attributes or element.tag == "body":
        return set()
    text = " ".join(element.attributes.get(name, "") for name in _KEYWORD_ATTRIBUTES)
    return {word.lower() for word in _KEYWORD_PATTERN.findall(text)}
