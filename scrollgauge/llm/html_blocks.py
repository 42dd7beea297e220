"""Parse HTML into text blocks annotated with metadata from the enclosing markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by layout role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
INLINE_BOXES = frozenset("ins span".split())
CODE_TAGS = frozenset("code pre".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)

# Maps a start tag to the open elements that it implicitly closes.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
IMPLICITLY_CLOSED_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags, roles, and class or id tokens that identify boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert announcement aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion foot footer form gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo rail recommended related replies reply
    search share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar
    topbar widget""".split()
)

# Tags, roles, and class or id tokens that identify the article.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" don't describe the element's own role.
_QUALIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]")
_TRUNCATED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*+\Z")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element, with state inherited from ancestors and aggregated from descendants.

    Elements have the same ``path`` if they and their ancestors have the same tags and classes.
    ``article`` is the enclosing element marked as an article (possibly this one), if any.
    """

    tag: str
    parent: "Element | None" = None
    path: int = 0
    is_section: bool = False
    article: "Element | None" = None
    is_furniture: bool = False
    is_unseen: bool = False
    in_link: bool = False
    in_heading: bool = False
    in_code: bool = False
    chars: int = 0
    has_headline: bool = False
    has_article: bool = False
    # Indices of the blocks this element contains.
    blocks: range = range(0)


@dataclass(frozen=True)
class Block:
    """The text between two block-level tags, with its innermost enclosing block element."""

    number: int
    text: str
    link_density: float
    element: Element


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTML treats marked sections as comments, but HTMLParser rejects unknown ones.
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-[")
    parser.feed(_TRUNCATED_TAG.sub("", html))
    parser.close()
    return parser.blocks


def _tokenize_attributes(
    attributes: dict[str, str | None], in_heading: bool
) -> set[str]:
    """Return lowercase tokens from an element's class, role, itemprop and id attributes.

    Ids within headings are ignored, since they usually just repeat the heading text.
    """
    keys = ("class", "role", "itemprop") + (() if in_heading else ("id",))
    attribute_text = " ".join(attributes.get(key) or "" for key in keys)
    relevant_names = (
        name for name in attribute_text.split() if not _QUALIFIER.search(name)
    )
    return {
        token.lower() for name in relevant_names for token in _NAME_PART.findall(name)
    }


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    in_heading = tag in HEADINGS or (parent.in_heading and tag not in BLOCK_TAGS)
    # Classes on html and body describe page layout, and those in code are for syntax highlighting.
    ignore_attributes = tag in ("html", "body") or (
        parent.in_code and tag in INLINE_BOXES
    )
    tokens = (
        {tag}
        if ignore_attributes
        else {tag} | _tokenize_attributes(attributes, in_heading)
    )
    boilerplate_tokens = BOILERPLATE_KEYWORDS & tokens
    is_block = tag in BLOCK_TAGS
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    skip_text = (
        tag in INVISIBLE_TAGS
        or is_hidden
        or (boilerplate_tokens and tag in INLINE_BOXES)
    )
    # An article's header contains its headline, and a nested article is treated as a comment.
    is_article_header = boilerplate_tokens == {"header"} and (
        parent.article is not None or tag in HEADINGS - {"h1"}
    )
    is_comment = (
        tag == "article" and parent.article is not None and parent.article.tag == tag
    )
    child = Element(
        tag,
        parent,
        path=(
            hash((parent.path, tag, attributes.get("class")))
            if is_block
            else parent.path
        ),
        is_section=tag == "section" or "class" in attributes,
        article=parent.article,
        is_furniture=is_comment
        or (bool(boilerplate_tokens) and is_block and not is_article_header),
        is_unseen=parent.is_unseen or bool(skip_text),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_heading=in_heading,
        in_code=parent.in_code or tag in CODE_TAGS,
        has_headline=tag in ("h1", "main"),
        has_article=tag in ("article", "main") and not is_comment,
    )
    if tag == "article" or (
        is_block and parent.article is None and ARTICLE_KEYWORDS & tokens
    ):
        child.article = child
    return child


def _is_article_wrapper(element: Element, root: Element) -> bool:
    """Return whether an element wraps the article, regardless of its boilerplate keywords.

    A wrapper contains the headline, plus either most of the page's text or an article element.
    """
    is_landmark = element.tag in ("header", "nav", "footer", "aside")
    has_main_content = element.has_article or 2 * element.chars > root.chars
    return element.has_headline and has_main_content and not is_landmark


class _BlockParser(HTMLParser):
    """Parser that tracks the stack of open elements and closes unclosed tags as a browser would."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._elements = [Element("")]
        self._open, self._open_blocks = self._elements[:], self._elements[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
            while self._open_blocks[-1].tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close(self._open_blocks[-1].tag)
        if tag == "a":
            self._close("a")
        if tag not in VOID_TAGS:
            element = _create_child_element(self._open[-1], tag, dict(attrs))
            element.blocks = range(len(self.blocks), 0)
            self._elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag):
        if tag == "p":
            self._end_block()
        innermost_tag = self._open_blocks[-1].tag
        self._close(innermost_tag if {tag, innermost_tag} <= HEADINGS else tag)

    def handle_data(self, data):
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if element.in_link:
                self._link_chars += len(" ".join(data.split()))

    def close(self):
        super().close()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_block()
        root, *elements = self._elements
        root.blocks = range(len(self.blocks))
        for element in elements:
            is_boilerplate = element.is_furniture and not _is_article_wrapper(
                element, root
            )
            element.is_furniture = is_boilerplate or element.parent.is_furniture

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            if self._open[-1] is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.blocks = range(element.blocks.start, len(self.blocks))
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline
            element.parent.has_article |= element.has_article

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open_blocks[-1]
            element.chars += len(text)
            self.blocks.append(
                Block(len(self.blocks), text, self._link_chars / len(text), element)
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False
