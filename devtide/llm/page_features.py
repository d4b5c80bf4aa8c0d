"""DOM node features for the content model: tag, class/id/role names, position, text length and link density."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator

from devtide.llm.dom import TEXT, Node

# Tags and class/id/role keywords commonly used for each page section. Each section is a single feature, so weights
# learned from one keyword generalize to the others.
_KEYWORDS_BY_SECTION = {
    "article": "article articlebody blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip tabs toc toolbar",
    "header": "banner head header masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts promo promoted sponsor sponsored",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses thread",
    "byline": "author byline dateline meta share sharing social tags",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in _KEYWORDS_BY_SECTION.items()
    for word in words.split()
}
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" describe an element's contents or siblings, not the element itself.
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|with|no)[-_]\S+")
_ARTICLE_TAGS = ("article", "main")
_CONTROL_TAGS = ("button", "label")
_RATIO_BIN_EDGES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)


def node_features(nodes: list[Node]) -> Iterator[list[str]]:
    """Yield the features of each node in a page. They ignore the words of the text, so are language-independent."""
    page_chars = max(_non_link_chars(nodes[0]), 1)
    largest_child = _largest_children(nodes)
    headings = [
        idx
        for idx, node in enumerate(nodes)
        if node.tag == "h1" and _non_link_chars(node)
    ]
    # Use the last <h1> as the title, since earlier ones are usually the site name.
    title_path = _with_ancestors(nodes, headings[-1:])
    heading_paths = _with_ancestors(nodes, headings)
    sections = _classify_page_sections(nodes, title_path)
    with_control = _with_ancestors(
        nodes, (idx for idx, node in enumerate(nodes) if node.tag in _CONTROL_TAGS)
    )
    with_copyright = _with_ancestors(
        nodes, (idx for idx, node in enumerate(nodes) if "©" in node.text)
    )
    sibling_counts = Counter((node.parent, node.tag, node.names) for node in nodes)
    title_positions = _relative_positions(
        nodes, max((idx for idx in title_path if nodes[idx].blocks > 1), default=None)
    )
    annotated_nodes = zip(
        nodes,
        sections,
        _classify_zones(nodes, sections),
        title_positions,
        _relative_positions(nodes, _find_densest_node(nodes)),
    )
    preceding_chars = 0
    for idx, (node, node_sections, zone, title_position, body_position) in enumerate(
        annotated_nodes
    ):
        size_bin = min(node.chars.bit_length(), 12)
        link_bin = bisect(_RATIO_BIN_EDGES, node.link_chars / max(node.chars, 1))
        positions = f"{title_position} {body_position}"
        if node.tag == TEXT:
            preceding_chars += _non_link_chars(node)
            yield [
                TEXT,
                f"text size {size_bin}",
                f"text links {link_bin} {nodes[node.parent].blocks > 1}",
                f"text {zone}",
            ]
            continue
        side_of_largest = (idx > largest_child[node.parent]) - (
            idx < largest_child[node.parent]
        )
        structure = (
            f"{min(node.blocks, 3)} {(idx in title_path) + (idx in heading_paths)}"
        )
        name_category = _name_feature(node, node_sections)
        yield [
            f"tag {node.tag} {zone}",
            f"tag {node.tag} {zone} {structure}",
            f"links {link_bin} {structure}",
            f"links {link_bin} {node.tag}",
            f"size {size_bin} {structure}",
            f"page share {bisect(_RATIO_BIN_EDGES, _non_link_chars(node) / page_chars)} {structure} {zone}",
            f"place {side_of_largest} {structure} {node.parent in title_path}",
            f"after {bisect(_RATIO_BIN_EDGES, preceding_chars / page_chars)} {structure}",
            f"bearings {positions} {zone}",
            f"bearings {positions} {structure}",
            f"likes {min(sibling_counts[node.parent, node.tag, node.names], 3)} {name_category} {structure}",
            f"holds {idx in with_control} {idx in with_copyright} {structure}",
            f"{name_category} {structure}",
            f"{name_category} {node.tag}",
            f"{name_category} {zone}",
            f"{name_category} {title_position}",
            *(f"part {section}" for section in sorted(node_sections)),
            *(f"name {name}" for name in _NAME_TOKEN.findall(node.names)),
        ]


def _classify_page_sections(nodes: list[Node], title_path: set[int]) -> list[set[str]]:
    """Return each node's sections. `<main>`, titled articles and their ancestors never get a boilerplate section."""
    sections = [_match_node_sections(node) for node in nodes]
    articles = [
        idx
        for idx in title_path
        if sections[idx] == {"article"} and nodes[idx].blocks > 1
    ]
    wrappers = _with_ancestors(
        nodes,
        [*articles, *(idx for idx, node in enumerate(nodes) if node.tag == "main")],
    )
    return [
        matched & {"article"} if idx in wrappers else matched
        for idx, matched in enumerate(sections)
    ]


def _match_node_sections(node: Node) -> set[str]:
    """Match a node's tag and names to page sections. Any other section, such as comments, overrides article."""
    tokens = map(
        str.lower,
        [node.tag, *_NAME_TOKEN.findall(_LAYOUT_MODIFIER.sub("", node.names))],
    )
    sections = {
        _SECTION_BY_KEYWORD[token] for token in tokens if token in _SECTION_BY_KEYWORD
    }
    return sections - {"article"} or sections


def _name_feature(node: Node, sections: set[str]) -> str:
    if sections:
        return "named article" if sections == {"article"} else "named boilerplate"
    return "named otherwise" if node.names.strip() else "unnamed"


def _non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def _largest_children(nodes: list[Node]) -> dict[int, int]:
    """Map each parent to its child with the most non-link text, taking the first on ties."""
    largest_child: dict[int, int] = {}
    for idx, node in enumerate(nodes):
        if _non_link_chars(node) > _non_link_chars(
            nodes[largest_child.setdefault(node.parent, idx)]
        ):
            largest_child[node.parent] = idx
    return largest_child


def _find_densest_node(nodes: list[Node]) -> int | None:
    """Return the index of the element with the most non-link text in single-block children, or None if no text."""
    chars_by_parent: Counter[int] = Counter()
    for node in nodes[1:]:
        if node.blocks == 1 and (node.tag != TEXT or nodes[node.parent].blocks > 1):
            chars_by_parent[node.parent] += _non_link_chars(node)
    return max(chars_by_parent, key=chars_by_parent.get, default=None)


def _relative_positions(nodes: list[Node], reference_idx: int | None) -> list[str]:
    """Classify each node relative to a reference node: itself, ancestor, child, deeper descendant, before or after."""
    if reference_idx is None:
        return ["none"] * len(nodes)
    reference_path = _with_ancestors(nodes, [reference_idx])
    positions = []
    for idx, node in enumerate(nodes):
        if idx in reference_path:
            positions.append("at" if idx == reference_idx else "around")
        elif node.parent == reference_idx:
            positions.append("child")
        elif positions[node.parent] in ("child", "within"):
            positions.append("within")
        else:
            positions.append("before" if idx < reference_idx else "after")
    return positions


def _classify_zones(nodes: list[Node], sections: list[set[str]]) -> list[str]:
    """Classify each node as a descendant of boilerplate, or otherwise as inside, around or outside an article."""
    in_boilerplate = [False]
    for node in nodes[1:]:
        in_boilerplate.append(
            in_boilerplate[node.parent] or bool(sections[node.parent] - {"article"})
        )
    articles = {
        idx
        for idx, node in enumerate(nodes)
        if node.tag in _ARTICLE_TAGS
        and sections[idx] == {"article"}
        and not in_boilerplate[idx]
    }
    article_paths = _with_ancestors(nodes, articles)
    zones = []
    for idx, node in enumerate(nodes):
        if in_boilerplate[idx]:
            zones.append("aside")
        elif idx in articles or (idx and zones[node.parent] == "inside"):
            zones.append("inside")
        else:
            zones.append(
                "around"
                if idx in article_paths
                else "outside" if article_paths else "unmarked"
            )
    return zones


def _with_ancestors(nodes: list[Node], indices: Iterable[int]) -> set[int]:
    visited: set[int] = set()
    for idx in indices:
        while idx >= 0 and idx not in visited:
            visited.add(idx)
            idx = nodes[idx].parent
    return visited
