"""Parse a web page into a tree of block elements and the text blocks they contain.

An element's key is a hash of its path from the root: the tags and classes along the path, plus each
container's position among siblings with the same label. Pages from the same site can therefore be
merged by key, and the paragraphs in a container share a single node.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Element roles inferred from the markup alone. FURNITURE marks boilerplate.
PLAIN, CONTAINER, HEADLINE, ARTICLE, FURNITURE = range(5)

_TOKEN_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?![\w-])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        |[!?][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NUMERIC_ENTITY_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PART_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Classes such as "has-sidebar" or "tag-social" describe a property of an element, not its role.
_PROPERTY_CLASS_RE = re.compile(r"(?<!\S)(?:has|no|with|category|tag)[-_]\S*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags, grouped by their effect on text structure.
_CONTAINER_TAGS = set(
    "aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section table td ul".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = {
    *_CONTAINER_TAGS,
    *_HEADING_TAGS,
    *"address article blockquote caption dd dt figcaption legend li p pre summary th tr".split(),
}
_LINE_BREAK_TAGS = {"br", "hr"}
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Tags, ARIA roles and class/id tokens that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)


@dataclass
class Node:
    """The elements of a page that share a path. ``parent`` is an index into the page's nodes."""

    key: int
    parent: int
    role: int
    tag: str = ""
    in_article: bool = False
    chars: int = 0
    children: list[str] = field(default_factory=list)

    @property
    def style(self) -> int:
        """Hash of the ordered child labels, identifying the node's layout on this page."""
        return fingerprint(" ".join(self.children))


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of the text, which fits in a signed long."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class Outline:
    """The element tree and text blocks of a parsed page.

    ``nodes`` lists parents before their children. ``blocks`` holds tuples of node index, text and
    link character count.

    Parsing accepts any string without raising. Unclosed elements are closed with their parent or at
    the end of the page.
    """

    def __init__(self, host: str, html: str):
        self.nodes = [Node(fingerprint(host), -1, CONTAINER)]
        self.blocks: list[tuple[int, str, int]] = []
        self._numbers: dict[int, int] = {}
        self._siblings: Counter = Counter()
        self._open_tags: Counter = Counter()
        # Stack of open elements: (tag, block node index, inside a link, text is skipped).
        self._open = [("", 0, False, False)]
        self._texts: list[str] = []
        self._link_chars = 0

        position = 0
        for token in _TOKEN_RE.finditer(html):
            if token.start() > position:
                self._add_text(html[position : token.start()])
            position = token.end()
            _, closing_slash, tag, attributes = token.groups()
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()
        self._clear_wrappers()

    def _add_text(self, text: str) -> None:
        _, _, in_link, skip_text = self._open[-1]
        if not skip_text:
            self._texts.append(_decode_entities(text))
            self._link_chars += len(text) if in_link else 0

    def _end_block(self) -> None:
        if text := self._texts and " ".join("".join(self._texts).split()):
            node_index = self._open[-1][1]
            node = self.nodes[node_index]
            link_chars = (
                0 if node.tag in _HEADING_TAGS else min(self._link_chars, len(text))
            )
            node.chars += len(text)
            self.blocks.append((node_index, text, link_chars))
        self._texts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost_tag = self._open[-1][0]
            if innermost_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_tags[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _LINE_BREAK_TAGS:
            self._end_block()
        if (
            tag in _LINE_BREAK_TAGS
            or tag in _IGNORED_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                parent_tag := self.nodes[self._open[-1][1]].tag
            ) == "p" or parent_tag in tags_to_close:
                self._close(parent_tag)
        names, aria_role, hidden = (
            _parse_attributes(attributes) if attributes else ([], "", False)
        )
        _, node_index, in_link, skip_text = self._open[-1]
        if tag in _BLOCK_TAGS:
            node_index = self._child(node_index, tag, names, aria_role)
        elif (
            not _BOILERPLATE_NAMES.isdisjoint(names)
            and self.nodes[node_index].role != PLAIN
        ):
            hidden = True
        self._open.append(
            (
                tag,
                node_index,
                in_link or tag == "a",
                skip_text or hidden or tag in _NON_TEXT_TAGS,
            )
        )
        self._open_tags[tag] += 1

    def _child(
        self, parent_index: int, tag: str, names: list[str], aria_role: str
    ) -> int:
        parent = self.nodes[parent_index]
        label = ".".join([tag, *names])
        parent.children.append(label)
        if tag in _CONTAINER_TAGS and (parent.role != PLAIN or parent_index == 0):
            self._siblings[parent_index, label] += 1
            label += f"#{self._siblings[parent_index, label]}"
        key = fingerprint(label, parent.key)
        if key not in self._numbers:
            role = _classify_element(tag, set(names), aria_role, parent.in_article)
            self._numbers[key] = len(self.nodes)
            self.nodes.append(
                Node(key, parent_index, role, tag, parent.in_article or role == ARTICLE)
            )
        return self._numbers[key]

    def _clear_wrappers(self) -> None:
        """Reclassify boilerplate nodes that wrap the headline (or ``<main>``) and most of the text.

        This overrides class and id hints. ``<header>`` and ``<nav>`` are never reclassified.
        """
        subtree_chars = [node.chars for node in self.nodes]
        has_headline = [
            node.role == HEADLINE or node.tag == "main" for node in self.nodes
        ]
        for node_index in range(len(self.nodes) - 1, 0, -1):
            parent_index = self.nodes[node_index].parent
            subtree_chars[parent_index] += subtree_chars[node_index]
            has_headline[parent_index] |= has_headline[node_index]
        for node, chars, wraps_headline in zip(self.nodes, subtree_chars, has_headline):
            is_wrapper = (
                node.tag not in ("header", "nav")
                and wraps_headline
                and 2 * chars > subtree_chars[0]
            )
            if node.role == FURNITURE and is_wrapper:
                node.role = ARTICLE if node.tag == "article" else CONTAINER


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits, which is already outside the Unicode range.
    Longer ones could exceed Python's integer conversion limit.
    """
    return unescape(_NUMERIC_ENTITY_RE.sub(r"&#\1", text) if "&#" in text else text)


def _parse_attributes(text: str) -> tuple[list[str], str, bool]:
    """Return an element's class and id tokens, its ARIA role, and whether it is hidden."""
    attrs = {
        name.lower(): double or single or bare
        for name, double, single, bare in _ATTRIBUTE_RE.findall(text)
    }
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    names = _NAME_PART_RE.findall(_PROPERTY_CLASS_RE.sub("", class_and_id))
    hidden = (
        "hidden" in attrs
        or "style" in attrs
        and bool(_HIDDEN_STYLE_RE.search(attrs["style"]))
    )
    return [name.lower() for name in names], attrs.get("role", "").lower(), hidden


def _classify_element(
    tag: str, names: set[str], aria_role: str, in_article: bool
) -> int:
    if tag == "h1":
        return HEADLINE
    if tag == "main" or aria_role == "main":
        return ARTICLE
    boilerplate_hints = names & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    if in_article:
        boilerplate_hints.discard("header")
    if boilerplate_hints or aria_role in _BOILERPLATE_ROLES:
        return FURNITURE
    if tag == "article" or aria_role == "article":
        return ARTICLE
    return CONTAINER if tag in _CONTAINER_TAGS else PLAIN
