"""HTML parsing into page outlines, which are merged to build a site style tree.

Siblings with the same presentation are usually collapsed into one element. An element's own body
text (plain paragraphs, headings and list items) becomes a single child content node. A node's key
hashes its site and its path from the root, so equal keys on different pages identify the same style
tree node.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Content node zones inferred from the markup: boilerplate around the article, unclassified,
# headline, or article content.
FURNITURE, UNMARKED, HEADLINE, ARTICLE = range(4)

_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML tags grouped by their role in text extraction.
_HIDDEN_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript noframes iframe template".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BREAK_TAGS = set("html head body hr".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "p li dt dd pre blockquote caption figcaption summary".split()
)
_BOILERPLATE_TAGS = set("nav aside header footer form dialog menu search".split())
_CONTROL_TAGS = set("button label select svg video audio object canvas".split())
_CONTAINER_TAGS = set(
    "article main section div center address figure details fieldset hgroup "
    "ul ol dl table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS

# Layout containers. Siblings with the same signature are distinguished by position.
_LAYOUT_TAGS = set("div section table tr td ul".split())

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("p", *_HEADING_TAGS), _HEADING_TAGS),
}

# Keywords in classes, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search "
    "header masthead banner topbar footer contentinfo copyright "
    "sidebar aside complementary related share sharing social newsletter subscribe "
    "notice cookie cookies consent gdpr popup modal dialog alert "
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo "
    "comment comments replies disqus".split()
)
# Classes that describe a page's state or topic rather than the element itself.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Text with a link density above this threshold is classified as a menu.
_MENU_LINK_DENSITY = 2 / 3


@dataclass(eq=False)
class _Element:
    key: int
    tag: str
    parent: "_Element | None" = None
    is_marked: bool = False
    children: dict = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    # Whether a sibling section or a container of the same class follows.
    is_continued: bool = False
    # Subtree aggregates: non-link character count, and which of h1, article and main it contains.
    branch_chars: int = 0
    landmarks: set = field(default_factory=set)


class _OpenTag(NamedTuple):
    """An unclosed tag, with counts of its child layout containers by signature."""

    tag: str
    element: _Element
    boxes: dict


def parse_outline(
    html: str, site: str, use_markup: bool
) -> tuple[list[tuple], list[tuple]]:
    """Parse a page into its nodes, in pre-order, and its text blocks, in document order.

    Each node is (key, parent index, style, character count, zone). Element nodes set the style, a
    hash of their children's keys, while content nodes set the last two fields. Each block is
    (node index, text, whether this is the first occurrence of the text in that node).
    """
    root = _Element(_hash_key(site, 0), "body")
    blocks = _TreeBuilder(root, use_markup).read(html)
    zones = _assign_zones(root, use_markup)
    nodes = []
    content_indices = {}
    stack = [(root, -1)]
    while stack:
        element, parent_index = stack.pop()
        children = [child for child in element.children.values() if child in zones]
        style = _hash_key(str([child.key for child in children]), bool(element.chars))
        node_index = len(nodes)
        nodes.append((element.key, parent_index, style, 0, None))
        stack.extend((child, node_index) for child in reversed(children))
        if element.chars:
            content_indices[element], zone = node_index + 1, zones[element]
            nodes.append(
                (
                    _hash_key(str(zone), element.key),
                    node_index,
                    None,
                    element.chars,
                    zone,
                )
            )
    first_indices = {block: index for index, block in reversed(list(enumerate(blocks)))}
    return nodes, [
        (content_indices[element], text, first_indices[element, text] == index)
        for index, (element, text) in enumerate(blocks)
    ]


def _hash_key(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, attributes) for each tag."""
    offset = 0
    while match := _TAG.search(html, offset):
        slash, name, attributes = match.groups("")
        text = html[offset : match.start()]
        name = name.lower()
        offset = match.end()
        if (
            name in _HIDDEN_TAG_END_PATTERNS
            and not slash
            and not attributes.endswith("/")
        ):
            offset = _HIDDEN_TAG_END_PATTERNS[name].search(html, offset).end()
        yield text, bool(slash), (
            "" if name in _HIDDEN_TAG_END_PATTERNS else name
        ), attributes
    yield html[offset:], True, "html", ""


class _TreeBuilder:
    """Builds the element tree under a root, closing unclosed tags much as a browser does."""

    def __init__(self, root: _Element, use_markup: bool):
        self._use_markup = use_markup
        self._stack = [_OpenTag("body", root, {})]
        self._open = Counter()
        self._blocks: list[tuple[_Element, str]] = []
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        # Stack depth at which the current link was opened, or 0 outside a link.
        self._link_depth = 0
        # Open inline elements whose text is suppressed, with the stack depth at which each opened.
        self._muted: list[tuple[str, int]] = []

    def read(self, html: str) -> list[tuple[_Element, str]]:
        """Parse the HTML and return its text blocks as (containing element, text) pairs."""
        for text, is_end, tag, attributes in _tokenize_html(html):
            if text and not self._muted:
                self._pieces.append(unescape(text))
                self._link_chars += len(text.strip()) if self._link_depth else 0
                self._after_break = self._after_break and text.isspace()
            if tag not in _BLOCK_TAGS:
                self._inline(tag, is_end, attributes)
            elif not is_end:
                self._start(tag, attributes)
            else:
                self._end_block()
                while self._open[tag] and self._close() != tag:
                    continue
        return self._blocks

    def _inline(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _BREAK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif self._muted and tag != self._muted[-1][0]:
            return
        elif self._muted and is_end:
            self._muted.pop()
        elif self._muted or not is_end and self._is_mute(tag, attributes):
            self._muted.append((tag, len(self._stack)))
        elif tag == "a":
            opens_link = not is_end and "href" in attributes.lower()
            self._link_depth = len(self._stack) if opens_link else 0

    def _is_mute(self, tag: str, attributes: str) -> bool:
        if tag in _VOID_TAGS or attributes.endswith("/"):
            return False
        values = _parse_attributes(attributes)
        is_boilerplate = (
            self._use_markup
            and not self._open["pre"]
            and bool(_find_boilerplate_keywords(values))
        )
        return tag in _CONTROL_TAGS or is_boilerplate or _is_hidden(values)

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._stack[-1].tag == "p" or self._stack[
            -1
        ].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        self._stack.append(
            _OpenTag(tag, self._element(tag, _parse_attributes(attributes)), {})
        )
        self._open[tag] += 1

    def _element(self, tag: str, values: dict[str, str]) -> _Element:
        """Get or create the element for a start tag. Plain text blocks use their parent element."""
        _, parent, sibling_counts = self._stack[-1]
        boilerplate_markers = (
            _find_boilerplate_keywords(values) | {tag} & _BOILERPLATE_TAGS
            if self._use_markup
            else set()
        )
        if self._open["article"] or self._open["main"]:
            boilerplate_markers.discard("header")
        is_marked = bool(boilerplate_markers) or _is_hidden(values)
        names = f"{values.get('class', '')} {values.get('id', '')}".split()
        if tag in _TEXT_BLOCK_TAGS and not names and not is_marked:
            return parent
        semantic_tag = (
            values["role"] if values.get("role") in ("main", "article") else tag
        )
        signature = (
            semantic_tag,
            re.sub(r"\d+", "", names[0]) if names else "",
            is_marked,
        )
        if tag in _LAYOUT_TAGS:
            if signature in sibling_counts and (
                tag == "section" or signature[1] in names
            ):
                parent.children[
                    (*signature, sibling_counts[signature])
                ].is_continued = True
            sibling_counts[signature] = sibling_counts.get(signature, 0) + 1
            signature = (*signature, sibling_counts[signature])
        if signature not in parent.children:
            parent.children[signature] = _Element(
                _hash_key(str(signature), parent.key), semantic_tag, parent, is_marked
            )
        return parent.children[signature]

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].element
            is_headline = self._open["h1"] > 0
            self._blocks.append((element, text))
            element.chars += len(text)
            element.link_chars += 0 if is_headline else min(self._link_chars, len(text))
            element.has_headline |= is_headline
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        if self._link_depth > len(self._stack):
            self._link_depth = 0
        while self._muted and self._muted[-1][1] > len(self._stack):
            self._muted.pop()
        return tag


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _is_hidden(values: dict[str, str]) -> bool:
    return (
        "hidden" in values
        or "style" in values
        and bool(_HIDDEN_STYLE_PATTERN.search(values["style"]))
    )


def _find_boilerplate_keywords(values: dict[str, str]) -> set[str]:
    names = " ".join(
        [values[name] for name in ("class", "id", "role") if name in values]
    )
    words = _NAME_WORD.findall(_STATE_CLASS.sub("", names)) if names else ()
    return _BOILERPLATE_WORDS.intersection(map(str.lower, words))


def _assign_zones(root: _Element, use_markup: bool) -> dict[_Element, int]:
    """Assign a zone to every element whose subtree contains text."""
    elements = _collect_text_elements(root)
    boilerplate = _select_subtrees(
        elements,
        lambda element: element.is_marked and not _wraps_main_content(element, root),
    )
    zones = {
        element: FURNITURE if element in boilerplate else UNMARKED
        for element in elements
    }
    if not use_markup:
        return zones
    candidates = [element for element in elements if element not in boilerplate]
    continued_elements = {element for element in candidates if element.is_continued}
    article_elements = _find_landmark_elements(candidates, "article")
    main_content = (
        article_elements
        or _find_landmark_elements(candidates, "main")
        or set(candidates)
    )
    for element in candidates:
        is_menu = (
            element.link_chars > _MENU_LINK_DENSITY * element.chars
            and element.tag != "article"
        )
        if is_menu or element not in main_content and not element.has_headline:
            zones[element] = FURNITURE
        elif element in article_elements:
            zones[element] = ARTICLE
        elif (
            element.has_headline and not {element, element.parent} & continued_elements
        ):
            zones[element] = HEADLINE
    return zones


def _collect_text_elements(root: _Element) -> list[_Element]:
    """Return the root and every element whose subtree contains text, parents first.

    Also updates each element's subtree aggregates in place.
    """
    elements, text_elements = [root], {root}
    for element in elements:
        elements.extend(element.children.values())
    for element in reversed(elements):
        element.branch_chars += element.chars - element.link_chars
        element.landmarks |= {element.tag} & {"article", "main"}
        if element.has_headline:
            element.landmarks.add("h1")
        if element.parent and (element.chars or element in text_elements):
            text_elements |= {element, element.parent}
            element.parent.branch_chars += element.branch_chars
            element.parent.landmarks |= element.landmarks
    return [element for element in elements if element in text_elements]


def _select_subtrees(
    elements: list[_Element], predicate: Callable[[_Element], bool]
) -> set[_Element]:
    """Return the elements that match `predicate`, along with all their descendants."""
    selected = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _find_landmark_elements(elements: list[_Element], tag: str) -> set[_Element]:
    """Return the elements in `tag` subtrees if they contain the headline or most of the text.

    This avoids mistaking teasers for the main content.
    """
    landmark_elements = _select_subtrees(elements, lambda element: element.tag == tag)
    landmark_chars, total_chars = (
        sum(element.chars - element.link_chars for element in group)
        for group in (landmark_elements, elements)
    )
    is_content = 2 * landmark_chars > total_chars or any(
        element.has_headline for element in landmark_elements
    )
    return landmark_elements if is_content else set()


def _wraps_main_content(element: _Element, root: _Element) -> bool:
    """Return whether an element marked as boilerplate actually wraps the page's main content."""
    required_landmarks = (
        {"h1", "article"} if element.tag in _BOILERPLATE_TAGS - {"form"} else {"h1"}
    )
    has_most_text = 2 * element.branch_chars > root.branch_chars
    return (
        "main" in element.landmarks
        or has_most_text
        and required_landmarks <= element.landmarks
    )
