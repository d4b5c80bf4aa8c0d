"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

TEXT = "#text"

# HTML tags grouped by parsing and rendering behavior. All other tags are treated as block elements.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset("area base col embed frame hr link meta param track".split())
_IMPLIED_TAGS = frozenset("body head html".split())
_HIDDEN_TAGS = "iframe noembed noframes noscript script select style svg template textarea title".split()
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements with an optional end tag, mapped to (siblings their start tag closes, containers that limit that scope).
_AUTO_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# No alternative can fail once its prefix has matched, so malformed markup never causes backtracking.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*"? | =\s*'[^']*'? | =)*) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _HIDDEN_TAGS
}


@dataclass
class Node:
    """An element or text block. `names` holds its class, id, role and itemprop; the counts cover its whole subtree."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    hidden: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            builder.write(_decode_entities(text))
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    return builder.finish()


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (text, is_end_tag, tag, attributes) for each text span and the tag that follows it, if any."""
    position = 0
    while markup := _MARKUP.search(html, position):
        text = html[position : markup.start()]
        position = markup.end()
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag not in _HIDDEN_END_TAG_PATTERNS:
            yield text, bool(slash), tag, attributes
            continue
        if not slash and not attributes.endswith("/"):
            position = _HIDDEN_END_TAG_PATTERNS[tag].search(html, position).end()
        yield text, False, "", ""
    yield html[position:], False, "", ""


class _TreeBuilder:
    """Builds the tree from tags and text. Unmatched end tags are ignored, and open elements close with their parent."""

    def __init__(self):
        self._nodes = [Node("body", parent=-1, depth=0)]
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def write(self, text: str) -> None:
        """Add text to the current block."""
        self._pieces.append(text)
        self._link_chars += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        """Handle a start tag."""
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self.write(" ")
        elif tag not in _INLINE_TAGS:
            self._end_block()
            if self._nodes[self._open[-1]].tag == "p":
                self._close(self._open[-1])
            if tag in _AUTO_CLOSE_RULES:
                sibling_idx, container_idx = map(
                    self._innermost, _AUTO_CLOSE_RULES[tag]
                )
                self._close(sibling_idx if sibling_idx > container_idx else 0)
            if tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
                self._open_element(tag, attributes)

    def end(self, tag: str) -> None:
        """Handle an end tag."""
        if tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS:
            self._end_block()
            self._in_link = False
            self._close(
                self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
            )

    def finish(self) -> list[Node]:
        """Flush pending text, aggregate counts up the tree and return the nodes."""
        self._end_block()
        for node in self._nodes[:0:-1]:
            parent = self._nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.blocks += node.blocks
        return self._nodes

    def _open_element(self, tag: str, attributes: str) -> None:
        node = Node(
            tag,
            self._open[-1],
            len(self._open),
            hidden=self._nodes[self._open[-1]].hidden,
        )
        if attributes:
            values = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attributes)
            }
            node.names = " ".join(
                values.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            node.hidden |= "hidden" in values or bool(
                _HIDDEN_STYLE.search(values.get("style", ""))
            )
        self._open.append(len(self._nodes))
        self._open_by_tag[tag].append(len(self._nodes))
        self._nodes.append(node)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """Return the index of the innermost open element with one of the tags, or 0 (the root) if there is none."""
        return max(
            [indices[-1] for tag in tags if (indices := self._open_by_tag[tag])],
            default=0,
        )

    def _close(self, node_idx: int) -> None:
        while node_idx and self._open[-1] >= node_idx:
            self._open_by_tag[self._nodes[self._open.pop()].tag].pop()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        parent = self._open[-1]
        if text and not self._nodes[parent].hidden:
            depth = len(self._open)
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                Node(
                    TEXT,
                    parent,
                    depth,
                    text=text,
                    chars=len(text),
                    link_chars=link_chars,
                    blocks=1,
                )
            )
        self._pieces, self._link_chars = [], 0
