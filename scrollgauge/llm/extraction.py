"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, stop word density and link density.
The second resolves ambiguous blocks using the labels of their nearest GOOD or BAD neighbours.
The method follows Pomikálek, "Removing boilerplate and duplicate content from web corpora"
(2011).

Notices and user comments also look like prose, so the DOM structure is used as an extra signal.
Elements marked as boilerplate are dropped, and prose is only labelled GOOD within the main content
element. The boundaries of a marked article count as GOOD neighbours; page boundaries count as BAD.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial
from itertools import compress, takewhile
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from scrollgauge.llm.frames import valid_text, with_arrow_columns
from scrollgauge.llm.html_blocks import HEADINGS, Block, Element, split_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    """a about after all also an and are as at be been but by can for from had has have he her his
    i if in into is it its more no not of on one only or our she so than that the their there they
    this to was we were what when which who will with would you""",
    """aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen
    einer er es für hat ich im in ist mit nach nicht noch nur oder sich sie sind so über um und von
    vor war werden wie wird zu zum zur""",
    """à au aux avec ce ces cette comme dans de des du elle en est et été il ils je la le les leur
    mais ne nous on ont ou par pas plus pour que qui sa se ses son sont sur un une vous y""",
    """a al como con de del el en entre es esta este fue ha la las le lo los más me no o para pero
    por que se si sin sobre son su sus un una y ya""",
)

# Matches the heading of a comments section, in the same languages.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(readers?'? )?(comments|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)

# Score multiplier for body detection, applied once per signal: the block is prose, is inside a
# marked article, or shares a container with the headline.
_PUNCTUATION_WEIGHT = 3

_WORD = re.compile(r"\w+")


class Label(Enum):
    """First-pass classification of a block."""

    GOOD = "long prose"
    PROSE = "prose, but too short to be sure"
    UNCLEAR = "very short, or without stop words"
    BAD = "links"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Each page uses the stop word list with the most matches in its text."""

    short_chars: int = 70
    long_chars: int = 200
    min_stop_density: float = 0.15
    max_link_density: float = 0.5
    stop_words: Sequence[frozenset[str]] = tuple(
        frozenset(x.split()) for x in STOP_WORDS
    )


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's headline and article blocks, in order, one per line.

    Null or empty HTML, or a page with no article, yields an empty string. Pages are parsed in full
    regardless of length or depth, and malformed markup is tolerated. All rows are preserved,
    including duplicates, and empty input yields empty output. An existing ``text`` column is
    overwritten; other columns are unchanged.
    """
    return with_arrow_columns(
        pages, partial(_extract_batch, rules), [valid_text(html_column)], "text string"
    )


def _extract_batch(rules: BlockRules, pages: pa.Array) -> list[list[str]]:
    return [[extract_page_text(html, rules) for html in pages.to_pylist()]]


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the article text from a single page."""
    blocks = _remove_boilerplate(split_blocks(html), rules)
    labels = classify_blocks(blocks, rules)
    body = _find_body(blocks, labels)
    if body is None:
        return ""
    headlines = [] if body.has_headline else _find_headlines_above(body, blocks)
    if body.article:
        body_pairs = [
            pair for pair in zip(blocks, labels) if pair[0].number in body.blocks
        ]
        blocks, labels = map(list, zip(*body_pairs))
    else:
        labels = _restrict_labels_to_body(body, blocks, labels, rules)
    content_blocks = {
        *headlines[-1:],
        *compress(blocks, inherit_labels(blocks, labels, body)),
    }
    return "\n".join(
        block.text for block in sorted(content_blocks, key=attrgetter("number"))
    )


def _remove_boilerplate(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Drop boilerplate blocks and everything from the comments heading onwards."""
    content_blocks, has_text = [], False
    for block in blocks:
        element = block.element
        is_content_heading = element.tag in HEADINGS and not element.parent.is_furniture
        if has_text and is_content_heading and _COMMENTS_HEADING.fullmatch(block.text):
            break
        if not element.is_furniture:
            content_blocks.append(block)
            has_text |= len(block.text) >= rules.short_chars or element.tag == "h1"
    return content_blocks


def _find_headlines_above(body: Element, blocks: list[Block]) -> list[Block]:
    """Return the headlines just above the body, allowing two blocks (byline and date) in between."""
    search_range = range(body.blocks.start - 3, body.blocks.start)
    return [
        block
        for block in blocks
        if block.element.tag == "h1" and block.number in search_range
    ]


def classify_blocks(blocks: list[Block], rules: BlockRules) -> list[Label]:
    """Label each block independently of its neighbours (first pass)."""
    words_by_block = [_WORD.findall(block.text.lower()) for block in blocks]
    counts = Counter(word for block_words in words_by_block for word in block_words)
    stop_words = max(
        rules.stop_words,
        key=lambda stoplist: sum(counts[w] for w in stoplist & counts.keys()),
    )

    def classify_block(block: Block, words: list[str]) -> Label:
        if block.link_density > rules.max_link_density:
            return Label.BAD
        stop_density = sum(map(stop_words.__contains__, words)) / max(len(words), 1)
        if len(block.text) < rules.short_chars or stop_density < rules.min_stop_density:
            return Label.UNCLEAR
        return Label.GOOD if len(block.text) >= rules.long_chars else Label.PROSE

    return list(map(classify_block, blocks, words_by_block))


def _get_container(block: Block) -> Element:
    element = block.element
    return element.article or element.parent or element


def _find_body(blocks: list[Block], labels: list[Label]) -> Element | None:
    """Return the highest-scoring container, extended to span containers with the same DOM path."""
    headline_containers = {
        _get_container(block) for block in blocks if block.element.tag == "h1"
    }
    good_containers = {
        _get_container(block)
        for block, label in zip(blocks, labels)
        if label is Label.GOOD
    }
    scores = Counter()
    for block, label in zip(blocks, labels):
        if label is not Label.BAD:
            container = _get_container(block)
            n_signals = (
                (label is not Label.UNCLEAR)
                + bool(container.article)
                + (container in headline_containers)
            )
            scores[container] += len(block.text) * _PUNCTUATION_WEIGHT**n_signals
    articles_with_headline = [
        x for x in scores if x.tag == "article" and x.has_headline
    ]
    body = max(articles_with_headline or scores, key=scores.get, default=None)
    if body is None or body.article or (body.has_headline and not body.is_section):
        return body
    candidates = scores if body.is_section else (body, *good_containers)
    block_ranges = [
        container.blocks for container in candidates if container.path == body.path
    ]
    return replace(
        body,
        blocks=range(
            min(x.start for x in block_ranges), max(x.stop for x in block_ranges)
        ),
    )


def _restrict_labels_to_body(
    body: Element, blocks: list[Block], labels: list[Label], rules: BlockRules
) -> list[Label]:
    """Downgrade GOOD blocks to PROSE unless they are in the body or in a GOOD run right after it.

    If no GOOD block remains, the body's longest block may be promoted as a fallback.
    """
    body_indices = {i for i, block in enumerate(blocks) if block.number in body.blocks}
    body_indices.update(
        takewhile(
            lambda i: labels[i] is Label.GOOD, range(max(body_indices) + 1, len(labels))
        )
    )
    labels = [
        Label.PROSE if label is Label.GOOD and i not in body_indices else label
        for i, label in enumerate(labels)
    ]
    if Label.GOOD not in labels:
        max_length, longest_idx = max(
            (len(blocks[i].text), i) for i in body_indices if labels[i] is not Label.BAD
        )
        if (
            labels[longest_idx] is Label.PROSE
            or max_length >= rules.long_chars
            or body.has_headline
        ):
            labels[longest_idx] = Label.GOOD
    return labels


def inherit_labels(
    blocks: list[Block], labels: list[Label], body: Element
) -> list[bool]:
    """Return a boolean mask of the blocks to keep (second pass).

    An ambiguous block inherits the label of its nearest GOOD or BAD neighbours if they agree.
    Otherwise, a heading inherits from the block right after it, and other text is kept if it is in
    the body. The headline and prose of a marked article are always kept.
    """
    is_article = body.article is not None

    def iter_last_decided(indices: Iterable[int]) -> Iterator[int | None]:
        last_idx = None
        for i in indices:
            last_idx = i if labels[i] in (Label.GOOD, Label.BAD) else last_idx
            yield last_idx

    def is_good(i: int | None) -> bool:
        return is_article if i is None else labels[i] is Label.GOOD

    def should_keep(i: int, prev_idx: int | None, next_idx: int | None) -> bool:
        tag = blocks[i].element.tag
        if is_article and (tag == "h1" or labels[i] is Label.PROSE):
            return True
        if is_good(prev_idx) == is_good(next_idx) or (
            tag in HEADINGS and next_idx == i + 1
        ):
            return is_good(next_idx)
        return blocks[i].number in body.blocks

    indices = range(len(blocks))
    next_indices = reversed(list(iter_last_decided(reversed(indices))))
    return list(map(should_keep, indices, iter_last_decided(indices), next_indices))
