"""Main text extraction from web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by link density, length and stop-word density.
The second resolves the undecided blocks from the labels of their nearest classified neighbours
(Pomikálek, 2011). Both passes use markup hints such as ``<nav>`` or ``<article>``.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.llm.running import Batches, map_batches
from coverline.llm.words import STOP_WORDS, split_batches, to_valid_utf8

# HTML tags grouped by layout or purpose.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Words in a class, id or role that indicate boilerplate, and names that mark the article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer
    gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"main|article|(article|entry|main|post|story)[-_]?(body|content|text)"
)
_LAYOUT_FLAG_PATTERN = re.compile(r"(category|has|no|tag|with)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# A decimal character reference this long may exceed the digit limit of ``int``.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{16,})")


class Region(Enum):
    """The page region that contains a block, as inferred from the markup."""

    UNMARKED = auto()
    ARTICLE = auto()
    ARTICLE_HEADER = auto()
    FORM = auto()
    FURNITURE = auto()
    UNSEEN = auto()


class Label(Enum):
    """A block's classification. ``SHORT`` and ``NEAR_GOOD`` are resolved in the second pass."""

    GOOD = auto()
    BAD = auto()
    SHORT = auto()
    NEAR_GOOD = auto()


class Block(NamedTuple):
    """The text between two block boundaries. Paragraphs also store their parent's start position."""

    text: str
    link_density: float = 0.0
    heading: bool = False
    region: Region = Region.UNMARKED
    paragraph_of: tuple[int, int] | None = None


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each ``page_id, url, html`` row, without a shuffle.

    Content blocks are joined by line feeds, with character references decoded and whitespace
    collapsed. Pages that are null, empty or have no text give an empty string. Malformed markup is
    parsed on a best-effort basis, pages are never truncated, and duplicate rows are preserved.
    """
    rows = pages.select("page_id", "url", to_valid_utf8("html").alias("text"))

    def extract_texts(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts = [
                extract_page_text(html, rules) for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    texts = map_batches(rows, extract_texts, rows.schema.toDDL())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract one page's main text. Article markup favours its blocks without penalizing others."""
    classified = [(block, classify_block(block, rules)) for block in parse_blocks(html)]
    labels = reclassify_by_context(classified, edge=Label.BAD)
    # The article boundaries count as good neighbours for the blocks inside it.
    article_blocks = {
        i: pair for i, pair in enumerate(classified) if pair[0].region is Region.ARTICLE
    }
    for i, label in zip(
        article_blocks,
        reclassify_by_context(list(article_blocks.values()), edge=Label.GOOD),
        strict=True,
    ):
        if label is Label.GOOD:
            labels[i] = label
    content_blocks = (
        block
        for (block, _), label in zip(classified, labels, strict=True)
        if label is Label.GOOD
    )
    return "\n".join(block.text for block in content_blocks)


def classify_block(block: Block, rules: BlockRules) -> Label:
    """Classify a block independently of its neighbours (first pass).

    Inside an article, low stop-word density gives ``NEAR_GOOD`` rather than ``BAD``.
    """
    in_article = block.region is Region.ARTICLE
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.link_density > max_link_density or ("©" in block.text and not in_article):
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.many_stop_words and len(block.text) >= rules.long_length:
        return Label.GOOD
    return (
        Label.NEAR_GOOD
        if stop_density >= rules.few_stop_words or in_article
        else Label.BAD
    )


def reclassify_by_context(
    classified: list[tuple[Block, Label]], edge: Label
) -> list[Label]:
    """Resolve undecided blocks from their neighbours' labels (second pass).

    ``edge`` is the label assumed before the first block and after the last.

    A near-good block needs one good neighbour, or a page without any good block. A short one needs
    two; one is enough inside an article, for a heading, or for a sibling of a good paragraph.
    """
    labels = [label for _, label in classified]
    no_good_blocks = Label.GOOD not in labels
    labels = [
        (
            _to_label(no_good_blocks or Label.GOOD in neighbours)
            if label is Label.NEAR_GOOD
            else label
        )
        for label, neighbours in zip(
            labels, _find_neighbour_labels(labels, edge), strict=True
        )
    ]
    blocks = [block for block, _ in classified]
    good_parents = {
        b.paragraph_of for b, label in zip(blocks, labels) if label is Label.GOOD
    } - {None}
    for index, (block, (prev_label, next_label)) in enumerate(
        zip(blocks, _find_neighbour_labels(labels, edge))
    ):
        if labels[index] is Label.SHORT:
            good_sides = (
                prev_label is Label.GOOD or block.heading,
                next_label is Label.GOOD,
            )
            in_content = (
                block.region is Region.ARTICLE or block.paragraph_of in good_parents
            )
            labels[index] = _to_label(
                any(good_sides) if in_content else all(good_sides)
            )
    return labels


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, excluding those marked up as boilerplate."""
    parser = _BlockParser()
    parser.feed(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:15]}", html
        )
    )
    parser.close()
    parser.end_block()
    return parser.blocks


def _to_label(is_good: bool) -> Label:
    return Label.GOOD if is_good else Label.BAD


def _find_neighbour_labels(
    labels: list[Label], edge: Label
) -> list[tuple[Label, Label]]:
    def find_preceding_labels(sequence: list[Label]) -> list[Label]:
        preceding, last_decided = [], edge
        for label in sequence:
            preceding.append(last_decided)
            last_decided = label if label in (Label.GOOD, Label.BAD) else last_decided
        return preceding

    return list(
        zip(
            find_preceding_labels(labels),
            find_preceding_labels(labels[::-1])[::-1],
            strict=True,
        )
    )


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: Region
) -> Region:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    if tag in ("html", "body"):
        return parent_region
    if parent_region is Region.UNSEEN or tag in _NON_TEXT_TAGS or is_hidden:
        return Region.UNSEEN
    if tag == "main":
        return Region.ARTICLE
    names = (
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        .lower()
        .split()
    )
    names = [name for name in names if not _LAYOUT_FLAG_PATTERN.match(name)]
    words = {word for name in names for word in re.findall("[a-z]+", name)}
    if (
        parent_region is Region.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
    ):
        return Region.FURNITURE
    # Some sites wrap the whole page in a form, so unlike other boilerplate it may hold the article.
    if tag == "form":
        return Region.FORM
    if tag == "header" or "header" in words:
        in_article = parent_region in (Region.ARTICLE, Region.ARTICLE_HEADER)
        return Region.ARTICLE_HEADER if in_article else Region.FURNITURE
    return (
        Region.ARTICLE
        if tag == "article" or any(map(_ARTICLE_NAME_PATTERN.fullmatch, names))
        else parent_region
    )


class _Element(NamedTuple):
    tag: str
    region: Region
    position: tuple[int, int]
    paragraph_of: tuple[int, int] | None


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", Region.UNMARKED, (0, 0), None)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._place: tuple | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        innermost = self._stack[-1]
        if tag in _BLOCK_TAGS and (
            innermost.region is not Region.UNSEEN or innermost.tag == "p"
        ):
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            parent = self._stack[-1]
            region = _classify_region(tag, dict(attrs), parent.region)
            paragraph_parent = parent.position if tag == "p" else parent.paragraph_of
            self._stack.append(_Element(tag, region, self.getpos(), paragraph_parent))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        region = self._stack[-1].region
        if region in (Region.UNSEEN, Region.FURNITURE, Region.FORM):
            return
        in_heading = any(map(self._open.get, _HEADING_TAGS))
        if region is Region.ARTICLE_HEADER:
            if not in_heading:
                return
            region = Region.ARTICLE
        self._parts.append(data)
        if visible_text := data.strip():
            self._place = self._place or (
                in_heading,
                region,
                self._stack[-1].paragraph_of,
            )
            self._link_chars += len(visible_text) if self._open["a"] else 0
            self._after_break = False

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._place:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(Block(text, self._link_chars / len(text), *self._place))
        self._parts, self._link_chars, self._place = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
