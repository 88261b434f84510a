"""Parse a web page into an outline of its block elements and the text blocks they contain.

The standard library's HTML parser takes quadratic time or raises on some malformed markup, which is
inevitable in a crawl. This module tokenizes with a single regular expression and accepts any input.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from fiscalake.llm.memo import remembering

# Matches text, a comment, an element whose content is not rendered, a tag, or a declaration.
_HTML_TOKEN = re.compile(
    r"(?P<text>(?:[^<]++|<(?![a-z/!?]))++)"
    r"|<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=unseen)[^>]*>?|\Z))"
    r"""|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<[^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,}")

# Text content elements and layout containers. Custom elements are treated as containers.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption address caption".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main nav aside header footer form fieldset legend dialog menu details summary center "
    "hgroup table thead tbody tfoot tr td th".split()
)
# Break tags only end a block. The content of controls and media is dropped without ending the block.
_BREAK_TAGS = frozenset("html head body br hr".split())
_CONTROL_TAGS = frozenset(
    "button select datalist svg template object canvas audio video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Structurally identical sibling containers may be separate layout sections. Beyond this limit, treat them as a list.
_MAX_DISTINCT_SIBLINGS = 6
_MAX_DEPTH = 100


class Block(NamedTuple):
    """A text block with its outline `node` and its number of characters outside links (`unlinked`)."""

    node: int
    text: str
    unlinked: int


class Page(NamedTuple):
    """A serialized `Outline` and its text blocks in document order."""

    outline: str
    blocks: list[Block]


@dataclass(slots=True, eq=False)
class _Element:
    label: str
    children: list[_Element] = field(default_factory=list)
    has_text: bool = False
    node: int = 0


def parse_page(markup: str | None) -> Page:
    """Split a page into blocks, decoding character references and collapsing whitespace.

    Repeated siblings, such as the paragraphs of an article, share an outline node.
    """
    root, blocks = _Element("body"), []
    for element, fragments, link_fragments in _parse_text_segments(
        _OVERLONG_CHAR_REF.sub("&#0", markup or ""), root
    ):
        if text := " ".join("".join(fragments).split()):
            element.has_text = True
            blocks.append(
                (
                    element,
                    text,
                    len(text) - len(" ".join("".join(link_fragments).split())),
                )
            )
    outline = "\n".join(_build_outline(root, 0))
    queue = [root]
    for element in queue:
        for child in element.children:
            child.node += element.node
        queue += element.children
    return Page(
        outline,
        [
            Block(element.node, text, non_link_chars)
            for element, text, non_link_chars in blocks
        ],
    )


def _parse_text_segments(
    markup: str, root: _Element
) -> list[tuple[_Element, list[str], list[str]]]:
    """Build the tree under `root` and return (element, text fragments, link text fragments) for each segment."""
    tag_stack = [""]
    element_stack = [root]
    open_counts = Counter()
    segments = []
    current_segment = None
    link_depth = 0

    def close_element() -> str:
        element_stack.pop()
        open_counts[tag_stack[-1]] -= 1
        return tag_stack.pop()

    for text, _, closing, tag, attributes in _HTML_TOKEN.findall(markup):
        tag = tag.lower()
        if text and element_stack[-1]:
            if current_segment is None:
                segments.append(current_segment := (element_stack[-1], [], []))
            current_segment[1].append(html.unescape(text))
            if link_depth and tag_stack[-1] != "h1":
                current_segment[2].append(current_segment[1][-1])
        elif tag == "a":
            link_depth = (
                len(tag_stack) if not closing and "href" in attributes.lower() else 0
            )
        elif tag in _BREAK_TAGS:
            current_segment = None
        elif (
            tag in FLOW_TAGS
            or tag in _CONTAINER_TAGS
            or tag in _CONTROL_TAGS
            or "-" in tag
        ):
            current_segment = current_segment if tag in _CONTROL_TAGS else None
            if closing:
                while open_counts[tag] and close_element() != tag:
                    pass
            elif tag not in _CONTROL_TAGS:
                while tag_stack[-1] == "p" or tag_stack[-1] in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
            link_depth = link_depth if link_depth <= len(tag_stack) else 0
            if not closing and not attributes.endswith("/"):
                element_stack.append(
                    _open_element(
                        element_stack[-1], _build_label(tag, attributes), len(tag_stack)
                    )
                )
                tag_stack.append(tag)
                open_counts[tag] += 1
    return segments


def _open_element(
    parent: _Element | None, label: str | None, depth: int
) -> _Element | None:
    """Return the element that receives a start tag's content, or None if the content is hidden."""
    if not (parent and label):
        return None
    if depth > _MAX_DEPTH:
        return parent
    parent.children.append(_Element(label))
    return parent.children[-1]


@remembering
def _build_label(tag: str, attributes: str) -> str | None:
    """Build a label from the tag, classes, id and role, stripping page-specific digits. Return None if hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        tag in _CONTROL_TAGS
        or "hidden" in attrs
        or re.search(r"(?i)display\s*:\s*none", attrs.get("style", ""))
    ):
        return None
    hyphenated = re.sub(
        r"(?<=[a-z])(?=[A-Z])",
        "-",
        " ".join(attrs.get(name, "") for name in ("class", "id", "role")),
    )
    names = {
        "-".join(re.findall(r"[a-z]+", name))
        for name in hyphenated.lower().split()
        if not _is_generated(name)
    }
    return ".".join([tag, *sorted(names - {""})])


def _is_generated(name: str) -> bool:
    """Return whether a name looks like a generated hash, whose letters could spell a word by chance."""
    return re.search(r"\d[a-z]", name) is not None


def _build_outline(element: _Element, depth: int) -> list[str]:
    """Return an element's outline lines, pruning subtrees without text. Sets each child's `node` relative to it."""
    lines = [" " * depth + element.label]
    offsets_by_subtree = defaultdict(list)
    for child in element.children:
        subtree = _build_outline(child, depth + 1)
        tag = child.label.partition(".")[0]
        if child.has_text or len(subtree) > 1 or tag == "article":
            offsets = offsets_by_subtree[tuple(subtree)]
            if len(offsets) < (1 if tag in FLOW_TAGS else _MAX_DISTINCT_SIBLINGS):
                offsets.append(len(lines))
                lines += subtree
            child.node = offsets[-1]
    return lines
