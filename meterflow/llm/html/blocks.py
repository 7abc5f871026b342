"""Parse HTML into text blocks (runs of text between block-level tags) and their DOM paths."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, including MathML, which do not split a text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr "
    "math menclose mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
# Block-level elements that usually contain text directly.
_TEXT_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 label legend li p pre summary td "
    "th".split()
)
# Block-level elements that usually contain other blocks.
_BLOCK_TAGS = frozenset(
    "address article aside body center details dialog dir div dl fieldset figure footer form head "
    "header hgroup html main menu nav ol search section table tbody tfoot thead tr ul".split()
)
# Block-level elements without content.
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
# Elements whose content is not readable page text.
_SKIPPED_TAGS = frozenset(
    "annotation annotation-xml audio button canvas iframe noscript object script select style svg "
    "template textarea title video".split()
)
_KNOWN_TAGS = _INLINE_TAGS | _TEXT_TAGS | _BLOCK_TAGS | _VOID_TAGS | _SKIPPED_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head", "title"},
}
# Document-level elements, whose tags and classes carry no signal about individual blocks.
_ROOT_TAGS = frozenset({"html", "head", "body"})
_CONTAINER_TAGS = frozenset({"article", "main"})
# In a compound class such as "has-sidebar", these describe a state or a topic, not the element.
_STATE_WORDS = frozenset(
    "active allow allowed category closed disabled enabled has hide is no not open overflow show "
    "tag with without".split()
)
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_UNFINISHED_TAG = re.compile("<[A-Za-z/!?]")


class Block(NamedTuple):
    """A text block, stored as a leaf of the page tree.

    Attributes:
        text: Block text, with character references decoded and whitespace collapsed.
        node: Index of the block's node in the page tree.
        container: Node index of the nearest article or main ancestor, or the root if there is none.
        link_share: Link density, the fraction of characters inside links.
        n_left: Number of elements closed since the previous block.
        n_entered: Number of elements opened since the previous block that are still open.
    """

    text: str
    node: int
    container: int
    link_share: float
    n_left: int
    n_entered: int


@dataclass
class Page:
    """A parsed page's text blocks and node tree. Paths share nodes, so depth adds no overhead.

    Attributes:
        blocks: Text blocks in document order.
        names: Path tokens added by each node: tags (``<nav>``), full classes, IDs and roles
            (``.top-nav``), their component words, and the enclosing tag of a block (``/p``).
        parents: Parent index of each node.
        ends: Exclusive end index of each node's subtree.
        containers: Node indices of the ``article`` and ``main`` elements, keyed by tag.
    """

    blocks: list[Block] = field(default_factory=list)
    names: list[list[str]] = field(default_factory=lambda: [["<>"]])
    parents: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [1])
    containers: dict[str, list[int]] = field(
        default_factory=lambda: {"article": [], "main": []}
    )

    def frame(self) -> int:
        """Return the lowest common ancestor of all blocks. Its tokens cannot distinguish them."""
        node = self.parents[self.blocks[0].node] if self.blocks else 0
        while node and self.ends[node] <= self.blocks[-1].node:
            node = self.parents[node]
        return node


class _Element(NamedTuple):
    """An open element on the parser stack.

    ``seen`` holds the selectors on the path from its container; ``added`` holds those it introduced.
    """

    tag: str
    node: int
    container: int
    is_read: bool
    seen: set[str]
    added: list[str]


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks and a node tree, tolerating unclosed and unmatched tags."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    return parser.page


class BlockParser(HTMLParser):
    """Incremental HTML parser that builds a :class:`Page` in ``page``."""

    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_Element("", 0, 0, True, set(), [])]
        self._n_open = Counter()
        self._n_inline = Counter()
        self._texts: list[str] = []
        self._link_chars = self._link_depth = 0
        self._last_depth = self._shared_depth = 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._link_depth = len(self._open)
        if tag in _INLINE_TAGS:
            return
        # Treat custom elements as inline within text and as block-level elsewhere.
        if tag not in _KNOWN_TAGS and (self._texts or self._open[-1].tag in _TEXT_TAGS):
            self._n_inline[tag] += 1
            return
        if tag not in _SKIPPED_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while tag not in _SKIPPED_TAGS and self._open[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._leave()
        self._enter(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._n_inline[tag]:
            self._n_inline[tag] -= 1
        elif tag not in _INLINE_TAGS:
            self._end_block()
            while self._n_open[tag] and self._leave() != tag:
                self._end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_read and (self._texts or data.strip()):
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finalize the page, discarding any truncated tag or comment at the end of the input."""
        if not _UNFINISHED_TAG.match(self.rawdata):
            super().close()
        self._end_block()
        while len(self._open) > 1:
            self._leave()
            self._end_block()
        self.page.ends[0] = len(self.page.ends)

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        _, node, container, is_readable, seen, _ = self._open[-1]
        is_readable = is_readable and tag not in _SKIPPED_TAGS
        semantic_tag = "main" if tag != "article" and ("role", "main") in attrs else tag
        selectors = (
            _extract_selectors(semantic_tag, attrs)
            if is_readable and tag not in _ROOT_TAGS
            else []
        )
        is_container = semantic_tag in _CONTAINER_TAGS and bool(selectors)
        seen = set() if is_container else seen
        if added := [
            selector for selector in dict.fromkeys(selectors) if selector not in seen
        ]:
            seen.update(added)
            node = self._add_node(
                [token for selector in added for token in _tokenize_selector(selector)],
                node,
            )
        if is_container:
            self.page.containers[semantic_tag].append(container := node)
        self._open.append(_Element(tag, node, container, is_readable, seen, added))
        self._n_open[tag] += 1

    def _leave(self) -> str:
        element = self._open.pop()
        if element.added:
            element.seen.difference_update(element.added)
            self.page.ends[element.node] = len(self.page.ends)
        self._n_open[element.tag] -= 1
        self._shared_depth = min(self._shared_depth, len(self._open))
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return element.tag

    def _add_node(self, tokens: list[str], parent: int) -> int:
        self.page.names.append(tokens)
        self.page.parents.append(parent)
        self.page.ends.append(len(self.page.names))
        return len(self.page.names) - 1

    def _end_block(self) -> None:
        element, depth = self._open[-1], len(self._open)
        if not self._texts or not element.is_read:
            return
        text = " ".join("".join(self._texts).split())
        node = self._add_node([f"/{element.tag}"], element.node)
        link_density = min(1.0, self._link_chars / len(text))
        n_closed = self._last_depth - self._shared_depth
        n_opened = depth - self._shared_depth
        self.page.blocks.append(
            Block(text, node, element.container, link_density, n_closed, n_opened)
        )
        self._last_depth = self._shared_depth = depth
        self._texts, self._link_chars = [], 0


def _extract_selectors(tag: str, attrs: list[tuple[str, str | None]]) -> list[str]:
    """Return an element's bracketed tag, classes, ID and roles. Custom tags count as classes."""
    selectors = [] if tag == "div" else [f"<{tag}>" if tag in _KNOWN_TAGS else tag]
    for attribute, value in attrs:
        if attribute in _NAMING_ATTRIBUTES:
            selectors += (value or "").split()
        elif attribute == "hidden" or "display:none" in (value or "").replace(" ", ""):
            selectors.append("hidden")
    return selectors


def _tokenize_selector(selector: str) -> list[str]:
    if selector.startswith("<"):
        return [selector]
    words = [word.lower() for word in _NAME_WORD.findall(selector)]
    normalized = "." + "-".join(words)
    return [normalized, *words] if _STATE_WORDS.isdisjoint(words) else [normalized]
