"""Parse an HTML page into text blocks annotated with features of the surrounding markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags that delimit a text block, are void elements, or contain no readable page text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article div main section td".split())

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer foot footer header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


@dataclass(frozen=True)
class Block:
    """A text block, such as a paragraph, heading or list item, with whitespace collapsed."""

    text: str
    link_share: float
    heading: bool
    standing: int
    """Enclosing semantic markup: `UNMARKED`, `IN_MAIN` or `IN_ARTICLE`."""
    container: int
    """Container id, shared by blocks from sibling elements; 0 outside any container."""
    with_headline: bool
    """Whether the block is inside the first `h1`'s article, or its parent if there is no article."""


@dataclass
class _Region:
    """A region marked as boilerplate. It is exempt (`excused`) if it contains the main content."""

    outer: "_Region | None"
    excused: bool = False


@dataclass(eq=False)
class _Element:
    """An HTML element and the properties that apply to the text inside it."""

    tag: str = ""
    number: int = 0
    """Index in document order. Later elements up to `last_inside` are descendants of this one."""
    last_inside: float = float("inf")
    container: int = 0
    unseen: bool = False
    linked: bool = False
    heading: bool = False
    standing: int = UNMARKED
    article: "_Element | None" = None
    region: _Region | None = None

    @property
    def is_furniture(self) -> bool:
        return self.region is not None and not self.region.excused


def _is_boilerplate_element(tag: str, attributes: dict[str, str]) -> bool:
    class_and_id = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return tag not in ("html", "body", "main") and (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or any(
            token.lower() in _BOILERPLATE_KEYWORDS
            for token in _NAME_TOKEN_PATTERN.findall(class_and_id)
        )
    )


class _BlockParser(HTMLParser):
    """Collect text blocks using a stack of open elements. Tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        HTMLParser.__init__(self)
        self.found: list[tuple[str, float, _Element]] = []
        self.headed: _Element | None = None
        self._open = [_Element()]
        self._open_tags = Counter()
        self._opened = 0
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag in _BLOCK_TAGS or tag == "a":
            self._close("a" if tag == "a" else "p")
        if tag in ("li", "dd", "dt", "td", "th", "tr") and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        is_main = "main" in (tag, attributes.get("role"))
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_container_child = tag in _BLOCK_TAGS and parent.tag in _CONTAINER_TAGS
        self._opened += 1
        element = _Element(
            tag,
            self._opened,
            container=parent.number if is_container_child else parent.container,
            unseen=parent.unseen or is_hidden or tag in _NON_CONTENT_TAGS,
            linked=parent.linked or (tag == "a" and "href" in attributes),
            heading=parent.heading or tag in _HEADING_TAGS,
            standing=max(parent.standing, IN_MAIN if is_main else UNMARKED),
            article=parent.article,
            region=(
                _Region(parent.region)
                if _is_boilerplate_element(tag, attributes)
                else parent.region
            ),
        )
        if tag == "article":
            element.standing, element.article = IN_ARTICLE, element
        ancestor_region = (
            parent.region if is_main or (tag == "h1" and element.standing) else None
        )
        while ancestor_region and not ancestor_region.excused:
            ancestor_region.excused, ancestor_region = True, ancestor_region.outer
        if tag == "h1" and not (self.headed or element.is_furniture):
            self.headed = element.article or parent
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            element = self._open.pop()
            element.last_inside = self._opened
            self._open_tags[element.tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def _end_block(self) -> None:
        """Flush the buffered text as a block, attributed to the element of its longest fragment."""
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            lengths = [len(fragment.strip()) for fragment, _ in fragments]
            link_length = sum(
                length
                for length, (_, element) in zip(lengths, fragments)
                if element.linked
            )
            self.found.append(
                (
                    text,
                    link_length / sum(lengths),
                    fragments[lengths.index(max(lengths))][1],
                )
            )


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks of a page, excluding those marked up as boilerplate."""
    parser = _BlockParser()
    # The appended tag flushes trailing text. An unterminated tag or comment is dropped.
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html) + "<p>")
    parser.handle_endtag("body")
    headline_container = (
        parser.headed
        if parser.headed and parser.headed.tag in _CONTAINER_TAGS
        else None
    )
    return [
        Block(
            text,
            link_density,
            element.heading,
            element.standing,
            element.container,
            headline_container is not None
            and headline_container.number
            <= element.number
            <= headline_container.last_inside,
        )
        for text, link_density, element in parser.found
        if not element.is_furniture
    ]
