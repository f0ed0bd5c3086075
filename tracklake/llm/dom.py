"""Lenient HTML parser that builds a tree of a page's block elements."""

import html
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements that hold body text and may repeat any number of times under one parent.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption caption tr".split()
)
# Elements that are semantically not part of an article.
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
# Elements that may wrap a whole article, whatever their tag or class suggests.
WRAPPER_TAGS = frozenset("div section article main form center table tbody td".split())
_OTHER_BLOCK_TAGS = frozenset(
    "header fieldset address details summary hgroup thead tfoot th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | WRAPPER_TAGS | _OTHER_BLOCK_TAGS
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|select|button"
)
# Start tag -> (open elements it implicitly closes, ancestors at which the search stops).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<unshown>{_SKIPPED_TAGS_PATTERN})(?=[\s/>])(?:[^>]*/> | .*?(?:</(?P=unshown)\s*>|\Z))
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)
              (?P<attributes>(?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*)(?:>|\Z)
            | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Deeper elements add their text to their ancestor at this depth, as in browsers.
_MAX_DEPTH = 120
# Above these limits (siblings per label, distinct labels), siblings count as a list, not a layout.
_MAX_ALIKE, _MAX_SIBLINGS = 8, 64


class Block(NamedTuple):
    """A run of text between block boundaries, with its sequence number and non-link text length."""

    number: int
    text: str
    unlinked: int


@dataclass(eq=False)
class Node:
    """A block element, or a list of siblings merged into one. Alignment compares the ``label``."""

    tag: str
    label: str
    furniture: bool = False
    blocks: list[Block] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants, skipping boilerplate (``furniture``) subtrees."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += [child for child in reversed(node.children) if not child.furniture]


def _element(tag: str, attribute_text: str) -> Node:
    if not attribute_text:
        return Node(tag, tag, tag in _BOILERPLATE_TAGS)
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    identifiers = " ".join(attributes.get(name, "") for name in ("id", "class", "role"))
    keywords = set(re.findall("[a-z]+", identifiers))
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_hidden or keywords & _BOILERPLATE_KEYWORDS
    )
    return Node(tag, " ".join([tag, *sorted(keywords)]), bool(is_boilerplate))


class _TreeBuilder:
    def __init__(self):
        self.path = [Node("body", "body")]
        self.in_link = False
        self._parts = []
        self._unlinked = 0
        self._blocks = 0

    def add_text(self, raw_text: str) -> None:
        self._parts.append(html.unescape(raw_text))
        self._unlinked += 0 if self.in_link else len(raw_text.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.path[-1].blocks.append(Block(self._blocks, text, self._unlinked))
                self._blocks += 1
            self._parts, self._unlinked = [], 0

    def open(self, tag: str, attribute_text: str) -> None:
        self.end_block()
        if self.path[-1].tag == "p":
            self.path.pop()
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if len(self.path) < _MAX_DEPTH:
            node = _element(tag, attribute_text)
            if tag == "header" and not any(
                ancestor.tag in ("article", "main") for ancestor in self.path
            ):
                node.furniture = True
            self.path[-1].children.append(node)
            self.path.append(node)

    def close(self, tags, boundary_tags=()) -> None:
        self.end_block()
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag in tags:
                del self.path[depth:]
                return
            if self.path[depth].tag in boundary_tags:
                return


def _merge_repeated_siblings(node: Node) -> None:
    """Merge repeated siblings into one node, so long and short pages have the same structure."""
    if len(node.children) > 1:
        label_counts = Counter(child.label for child in node.children)
        merged = {}
        for index, child in enumerate(node.children):
            if len(label_counts) > _MAX_SIBLINGS:
                child.label = child.tag
            is_list_item = (
                len(label_counts) > _MAX_SIBLINGS
                or label_counts[child.label] > _MAX_ALIKE
            )
            key = (
                (child.label, child.furniture)
                if is_list_item or child.tag in PROSE_TAGS
                else index
            )
            if (first := merged.setdefault(key, child)) is not child:
                first.blocks += child.blocks
                first.children += child.children
        node.children = list(merged.values())
    for child in node.children:
        _merge_repeated_siblings(child)


def parse(page: str) -> Node:
    """Parse HTML into a block tree, stripping inline tags and tolerating unclosed or stray tags."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attribute_text = match.groups()
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS and closing_slash:
            builder.close((tag,))
        elif tag in _BLOCK_TAGS:
            builder.open(tag, attribute_text)
        elif tag == "a":
            builder.in_link = not closing_slash and "href" in attribute_text.lower()
        elif tag in ("br", "hr"):
            builder.end_block()
    builder.add_text(page[position:])
    builder.end_block()
    _merge_repeated_siblings(builder.path[0])
    return builder.path[0]


def serialise(tree: Node) -> bytes:
    """Serialise a tree for transfer between tasks, omitting the text of boilerplate subtrees."""

    def to_tuple(node: Node, include_text: bool) -> tuple:
        children = [
            to_tuple(child, include_text and not child.furniture)
            for child in node.children
        ]
        blocks = list(map(tuple, node.blocks)) if include_text else []
        return node.tag, node.label, node.furniture, blocks, children

    return pickle.dumps(to_tuple(tree, True))


def deserialise(payload: bytes) -> Node:
    """Rebuild a tree from the output of :func:`serialise`."""

    def build_node(
        tag: str, label: str, is_boilerplate: bool, blocks: list, children: list
    ) -> Node:
        child_nodes = [build_node(*child) for child in children]
        return Node(
            tag, label, is_boilerplate, list(map(Block._make, blocks)), child_nodes
        )

    return build_node(*pickle.loads(payload))
