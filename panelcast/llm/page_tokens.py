"""Tokenize an HTML page into a sequence of tags and text blocks, each with a context used for scoring.

Malformed markup is expected: tags may be unclosed, closed twice or truncated. A context lists features from most
general to most specific. Each has low cardinality, so the number of contexts stays small regardless of corpus size.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import pairwise
from operator import attrgetter

# Elements whose content is excluded from the page text.
RAW_TEXT_TAGS = "script style title textarea noscript template"
# Void elements have no content; inline elements do not start a new line.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt "
    "ruby s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Block-level start tags also close an open paragraph.
IMPLIED_END_TAGS = {
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    "li": ("li",),
    "option": ("option",),
    "body": ("head",),
}
# Text structure elements, as opposed to layout containers.
TAG_KINDS = {
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), "heading"),
    **dict.fromkeys("p pre blockquote br hr figure figcaption".split(), "paragraph"),
    **dict.fromkeys("ul ol li dl dt dd".split(), "list"),
    "h1": "headline",
}
# Tags and keywords in class, id and role attributes that indicate boilerplate ("clutter") or content.
CLUTTER_TAGS = frozenset(
    "nav header footer aside form menu dialog button select svg iframe".split()
)
CLUTTER_HINTS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply responses search "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_HINTS = frozenset("article entry post story".split())
CONTENT_HINTS = ARTICLE_HINTS | {"content", "main"}
# Affixes that may be joined to a hint without a separator, as in "siteFooter" and "commentlist".
HINT_PREFIXES = "bottom left main page reader right site sub top user"
HINT_SUFFIXES = "area bar block body box container form item links list section slot text unit wrap wrapper"
# Text weights for locating the core content. Blocks shorter than BYLINE_CHARS may separate a headline from its text.
ZONE_FACTORS = {"plain": 1, "content": 3, "article": 6}
HEADLINE_FACTOR = 6
BYLINE_CHARS = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<({RAW_TEXT_TAGS.replace(' ', '|')})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
# Classes such as "has-sidebar" and "tag-social" describe a neighbour or a topic, not the element itself.
_HINT = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_]\S+"
    rf"|(?<![a-z0-9])(?:{HINT_PREFIXES.replace(' ', '|')})?({'|'.join(sorted(CLUTTER_HINTS | CONTENT_HINTS))})"
    rf"(?:{HINT_SUFFIXES.replace(' ', '|')})?(?:\d+(?:x\d+)?)?(?![a-z0-9])"
)
# Truncate numeric character references: Python rejects very long integer strings, and eight digits already exceed
# the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none")

Context = tuple[str, ...]


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Its zone (clutter, article, content or plain) is inferred from its markup or inherited."""

    name: str
    zone: str = "plain"
    parent: Element | None = None
    style_class: str = ""
    in_link: bool = False
    in_core: bool = False
    # Position relative to the core content (before, between or after), for non-core elements in the article container.
    side: str = ""
    has_end_tag: bool = False
    # The nearest block-level element and the nearest layout container. Either may be this element itself.
    line: Element | None = None
    box: Element | None = None

    @property
    def is_whole_page(self) -> bool:
        """Whether this is `<body>`, `<html>` or the synthetic root."""
        return self.name in ("", "html", "body")

    @property
    def may_wrap_page(self) -> bool:
        """Whether this is classified as clutter on weak evidence only: a form tag, its class, or a missing end tag."""
        return self.zone == "clutter" and not (
            self.has_end_tag and self.name in CLUTTER_TAGS - {"form"}
        )


@dataclass(slots=True)
class Block:
    """The text between two block-level tags."""

    element: Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


@dataclass(frozen=True, slots=True)
class Token:
    """A tag (empty text, size 1) or a text block (size is its word count)."""

    context: Context
    text: str = ""
    size: int = 1


def _is_article_element(element: Element) -> bool:
    is_article = element.name == "article" and element.zone == "article"
    return is_article or not ARTICLE_HINTS.isdisjoint(
        _HINT.findall(element.style_class)
    )


def _is_article_container(element: Element) -> bool:
    return (
        element.zone == "article"
        or element.name == "main"
        or _is_article_element(element)
    )


def _classify_zone(
    parent: Element, name: str, attrs: dict[str, str], is_wrapper: bool
) -> str:
    hint_text = " ".join(attrs[key] for key in ("class", "id", "role") if key in attrs)
    hints = {*_HINT.findall(hint_text), attrs.get("aria-label", "").strip("'\"")}
    clutter_signals = (
        set() if is_wrapper else hints & CLUTTER_HINTS | CLUTTER_TAGS & {name}
    )
    if name in ("html", "body"):
        return "plain"
    if "hidden" in attrs or _NOT_DISPLAYED.search(attrs.get("style", "")):
        return "clutter"
    if name == "main":
        return "content"
    if clutter_signals == {"header"} and (
        _is_article_container(parent) or hints & CONTENT_HINTS - {"main"}
    ):
        return parent.zone
    if clutter_signals or parent.zone == "clutter":
        return "clutter"
    if "article" in (name, parent.zone):
        return "article"
    return "content" if hints & CONTENT_HINTS else parent.zone


def _create_child(
    parent: Element, name: str, raw_attrs: str, is_wrapper: bool
) -> Element:
    attrs = dict(_ATTRIBUTE.findall(raw_attrs.lower())) if raw_attrs else {}
    in_link = "href" in attrs or parent.in_link and name in INLINE_TAGS
    element = Element(
        name,
        _classify_zone(parent, name, attrs, is_wrapper),
        parent,
        attrs.get("class", ""),
        in_link,
    )
    element.line = parent.line if name in INLINE_TAGS else element
    inherits_container = (
        name in INLINE_TAGS or name in TAG_KINDS or parent.zone == "article"
    )
    element.box = parent.box if inherits_container else element
    return element


class _ParsedPage:
    """A page's parsed elements, plus a `sequence` of text blocks and block-level tags in document order.

    `wrappers` holds the indices of elements whose clutter tags and hints are ignored.
    """

    def __init__(self, markup: str, wrappers: frozenset[int] = frozenset()):
        self.wrappers = wrappers
        root = Element("")
        root.line = root.box = root
        self.elements = [root]
        self.open = [root]
        self.open_names = Counter()
        self.sequence: list[Element | Block] = [root]
        position = 0
        for match in _MARKUP.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            _, closing, name, raw_attrs = match.groups()
            if name and closing:
                self._close(name.lower())
            elif name:
                self._open(name.lower(), raw_attrs)
        self._add_text(markup[position:])
        self.blocks = [item for item in self.sequence if isinstance(item, Block)]
        for block in self.blocks:
            block.text = " ".join("".join(block.parts).split())

    def mistaken_wrappers(self) -> frozenset[int]:
        """Return the indices of page wrappers misclassified as clutter.

        These are forms, or containers with a class like "sidebar-left", that hold the headline and most of the text.
        If the page has no headline and only clutter, a single `<article>` is used in place of the headline.
        """
        anchors = {block.element for block in self.blocks if block.element.name == "h1"}
        if not anchors and not any(map(_is_body_text, self.blocks)):
            articles = {
                element for element in self.elements if element.name == "article"
            }
            anchors = articles if len(articles) == 1 else set()
        if {anchor.zone for anchor in anchors} != {"clutter"}:
            return frozenset()
        char_counts = Counter()
        for block in self.blocks:
            char_counts[block.element] += len(block.text)
        for element in reversed(self.elements[1:]):
            char_counts[element.parent] += char_counts[element]
            if element in anchors:
                anchors.add(element.parent)
        wrappers = {
            anchor
            for anchor in anchors
            if anchor.may_wrap_page
            and 2 * char_counts[anchor] > char_counts[self.elements[0]]
        }
        return frozenset(
            index for index, element in enumerate(self.elements) if element in wrappers
        )

    def _add_text(self, text: str) -> None:
        element = self.open[-1]
        if not text or element.zone == "clutter" and element.line.zone != "clutter":
            return
        if not isinstance(self.sequence[-1], Block):
            self.sequence.append(Block(element.line))
        self.sequence[-1].parts.append(
            html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        )
        self.sequence[-1].link_chars += len(text.strip()) * element.in_link

    def _open(self, name: str, raw_attrs: str) -> None:
        tags_to_close = (
            ()
            if name in INLINE_TAGS or name == "br"
            else ("p", *IMPLIED_END_TAGS.get(name, ()))
        )
        while (block_tag := self.open[-1].line.name) in tags_to_close:
            self._close(block_tag)
        element = _create_child(
            self.open[-1],
            name,
            raw_attrs,
            is_wrapper=len(self.elements) in self.wrappers,
        )
        self.elements.append(element)
        if name not in INLINE_TAGS:
            self.sequence.append(element)
        if name not in VOID_TAGS and not raw_attrs.endswith((" /", '"/')):
            self.open.append(element)
            self.open_names[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost `name` element and its descendants. Tags like `</b>` never close a block-level element."""
        element = self.open[-1].line
        while self.open_names[name] and (
            name not in INLINE_TAGS
            or self.open[-1].name in INLINE_TAGS
            or name in CLUTTER_TAGS
        ):
            element = self.open.pop()
            self.open_names[element.name] -= 1
            if element.name == name:
                element.has_end_tag = True
                break
        if name not in INLINE_TAGS:
            self.sequence.append(element)


def _is_link_heavy(block: Block) -> bool:
    return 2 * block.link_chars > len(block.text)


def _is_body_text(block: Block) -> bool:
    return (
        bool(block.text)
        and block.element.zone != "clutter"
        and not _is_link_heavy(block)
    )


def _find_preceding_heading(core: Element, body_blocks: list[Block]) -> Element | None:
    """Return the h2-h6 heading immediately before the core content in its parent container, if any."""
    for previous, block in pairwise(body_blocks):
        if block.element.box is core:
            in_parent_container = (
                previous.element.box is core.parent and not core.parent.is_whole_page
            )
            return (
                previous.element
                if in_parent_container
                and TAG_KINDS.get(previous.element.name) == "heading"
                else None
            )
    return None


def _mark_core_content(elements: list[Element], blocks: list[Block]) -> None:
    """Set `in_core` on the container with the most body text, its matching siblings, its headline and their descendants.

    Text is weighted higher inside article markup and in containers where it follows a headline. A container with both
    the headline and multiple paragraphs gets an extra boost, so that long comment sections do not outscore it.
    """
    body_blocks = list(filter(_is_body_text, blocks))
    scores, headlines, headline = Counter(), {}, None
    for block in body_blocks:
        scores[block.element.box] += len(block.text) * ZONE_FACTORS[block.element.zone]
        if block.element.name == "h1":
            headline = block.element
        elif headline:
            headlines[block.element.box] = headline
            headline = headline if len(block.text) < BYLINE_CHARS else None
    if not scores:
        return
    paragraph_counts = Counter(
        block.element.box for block in body_blocks if len(block.text) >= BYLINE_CHARS
    )
    for container, headline in headlines.items():
        is_full_article = (
            headline.box is container
            and paragraph_counts[container] > 1
            and not container.is_whole_page
        )
        scores[container] *= HEADLINE_FACTOR ** (1 + is_full_article)
    core = max(scores, key=scores.get)
    headline = headlines.get(core) or _find_preceding_heading(core, body_blocks)
    # Containers without a class match only if they share a headline; otherwise every part of the page would match.
    shares_headline = (
        headline and headline.box is core.parent and not core.parent.is_whole_page
    )
    include_siblings = core.style_class or core.name == "section" or shares_headline
    sibling_key = attrgetter("parent", "name", "style_class")
    for element in elements:
        is_root = (
            element in (core, headline)
            or include_siblings
            and sibling_key(element) == sibling_key(core)
        )
        element.in_core = bool(is_root or element.parent and element.parent.in_core)


def _mark_adjacent_content(elements: list[Element], blocks: list[Block]) -> None:
    """Set `side` on the non-core elements of the article container, starting at the headline.

    The container is the nearest ancestor of the core content that holds the headline or is marked up as an article.
    """
    core_elements = [element for element in elements if element.in_core]
    if not core_elements:
        return
    headlines = {}
    for block in filter(_is_body_text, blocks):
        if block.element.name == "h1":
            headlines.setdefault(block.element.box, block.element)
    container = core_elements[-1]
    while (
        container
        and (container.in_core or container not in headlines)
        and not _is_article_element(container)
    ):
        container = container.parent
    if not container or container.in_core or container.is_whole_page:
        return
    headline = headlines.get(container)
    if (
        headline
        and not headline.in_core
        and any(other.in_core for other in headlines.values())
    ):
        return
    subtree = {container}
    side = "" if headline else "before"
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
            if element.in_core and element.line.name != "h1":
                side = "after" if element is core_elements[-1] else "between"
            elif element is headline:
                side = side or "before"
            element.side = "" if element.in_core else side


def tokenize_page(markup: str) -> list[Token]:
    """Return block-level tags and text blocks in document order, with entities decoded and whitespace collapsed."""
    page = _ParsedPage(markup)
    if wrappers := page.mistaken_wrappers():
        page = _ParsedPage(markup, wrappers)
    _mark_core_content(page.elements, page.blocks)
    _mark_adjacent_content(page.elements, page.blocks)

    tokens = []
    for item in page.sequence:
        element = item.element if isinstance(item, Block) else item
        region = "core" if element.in_core else "outside"
        kind = TAG_KINDS.get(element.name, "box")
        # Put the more informative feature first, since an unseen context backs off to its prefix.
        base_context = (
            (element.zone, region)
            if element.zone == "clutter"
            else (region, element.zone)
        )
        if element.side and element.zone != "clutter":
            base_context = (*base_context, element.side)
        if item is element:
            tokens.append(Token(("tag", *base_context, kind)))
        elif item.text:
            n_words = item.text.count(" ") + 1
            style = "links" if _is_link_heavy(item) else "text"
            length = "short" if n_words < 10 else "long"
            tokens.append(
                Token(("word", *base_context, style, kind, length), item.text, n_words)
            )
    return tokens
