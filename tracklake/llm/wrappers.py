"""Wrapper induction: infer a site's template and extract content from the slots that vary.

Each page's DOM tree is aligned with the current template by simple tree matching (Yang,
"Identifying syntactic differences between two programs", 1991). Unmatched nodes are added to it.

Slots are keyed by path, so counts can be aggregated across separately aligned pages.
"""

from collections import Counter
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tracklake.llm import dom
from tracklake.llm.dom import Block, Node

# Text is boilerplate if at least this fraction of the pages that fill its slot share it there.
BOILERPLATE_THRESHOLD = 0.8
# It must also appear on this many pages. Prose needs more, as articles can share plain paragraphs.
_MIN_PAGES, _MIN_PAGES_FOR_PROSE = 3, 8
# A subtree with more than this fraction of the non-boilerplate text is treated as the article.
_DOMINANT_TEXT_RATIO = 0.6


@dataclass(eq=False)
class Slot:
    """A node in the template tree."""

    label: str
    children: list["Slot"] = field(default_factory=list)


class BlockOccurrence(NamedTuple):
    """A page's block ``number`` with the hashes of its ``slot`` path and ``text``.

    ``needed`` is the minimum number of matching pages for the block to count as boilerplate.
    """

    number: int
    slot: int
    text: int
    needed: int


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)


def match_trees(slot: Slot, node: Node) -> list[tuple[Node, Slot]]:
    """Return a maximum matching of same-label nodes that preserves ancestry and sibling order."""
    if slot.label != node.label:
        return []
    best = [[]] * (len(node.children) + 1)
    for child_slot in slot.children:
        row = [[]]
        for index, child in enumerate(node.children):
            child_matches = match_trees(child_slot, child)
            best_without_pair = max(row[index], best[index + 1], key=len)
            is_better = len(best[index]) + len(child_matches) > len(best_without_pair)
            row.append(best[index] + child_matches if is_better else best_without_pair)
        best = row
    return [(node, slot), *best[-1]]


def _align_to_template(template: Slot, page: Node) -> dict[Node, Slot]:
    """Map each node to a slot, adding slots to the template in place for unmatched nodes."""
    slots = dict(match_trees(template, page))
    pending = [page]
    while pending:
        parent = pending.pop()
        siblings, index = slots[parent].children, 0
        for child in parent.children:
            if child not in slots:
                slots[child] = Slot(child.label)
                siblings.insert(index, slots[child])
            index = siblings.index(slots[child], index) + 1
        pending += parent.children
    return slots


def _unmark_article_wrappers(page: Node) -> None:
    """Clear the ``furniture`` flag on article wrappers such as ``<div class="has-sidebar">``."""

    def has_article(node: Node, tags: set[str]) -> bool:
        subtree_tags = {descendant.tag for descendant in node.walk()}
        return bool(subtree_tags & tags) or {"h1", "p"} <= subtree_tags

    pending = [] if has_article(page, {"main", "article"}) else [[page]]
    while pending:
        path = pending.pop(0)
        if len(path) > 1 and has_article(path[-1], {"main"}):
            for wrapper in path:
                wrapper.furniture = False
            return
        flagged = [
            child
            for node in path[-1].walk()
            for child in node.children
            if child.furniture
        ]
        pending += [
            [*path, child] for child in flagged if child.tag in dom.WRAPPER_TAGS
        ]


def _find_article_node(page: Node, content_blocks: dict[Node, list[Block]]) -> Node:
    """Find the node that holds the main content, without splitting an article."""
    weights = {}
    for node in reversed(list(page.walk())):
        children_weight = sum(weights.get(child, 0) for child in node.children)
        weights[node] = children_weight + sum(
            block.unlinked for block in content_blocks[node]
        )

    def is_article_part(sibling: Node, top_child: Node) -> bool:
        content_tags = {node.tag for node in sibling.walk() if content_blocks[node]}
        is_prose = (
            sibling.tag in dom.PROSE_TAGS
            or sibling.label == top_child.label
            and "p" in content_tags
        )
        return "h1" in content_tags or (is_prose and weights[sibling] > 0)

    node = page
    for tag in ("main", "article"):
        candidates = [descendant for descendant in node.walk() if descendant.tag == tag]
        node = max(candidates, key=weights.get, default=node)
    while node.tag != "article" and not any(
        block.unlinked for block in content_blocks[node]
    ):
        children = [child for child in node.children if child in weights]
        top_child = max(children, key=weights.get, default=None)
        if not top_child or weights[top_child] <= _DOMINANT_TEXT_RATIO * weights[node]:
            break
        if any(
            is_article_part(child, top_child)
            for child in children
            if child is not top_child
        ):
            break
        node = top_child
    return node


def _hash_slot_paths(template: Slot, site: str) -> dict[Slot, tuple[int, int]]:
    """Return two path hashes per slot: one of labels only, and one including sibling positions.

    The first is stable across the site's templates. The second distinguishes same-label siblings.
    """
    path_hashes = {template: (_hash_text(site),) * 2}
    pending = [template]
    while pending:
        parent = pending.pop()
        label_hash, position_hash = path_hashes[parent]
        label_counts = Counter(slot.label for slot in parent.children)
        seen_counts = Counter()
        for slot in parent.children:
            label = slot.label
            seen_counts[label] += 1
            position = (
                f" {seen_counts[label]} of {label_counts[label]}"
                if label_counts[label] > 1
                else ""
            )
            path_hashes[slot] = _hash_text(f"{label_hash}/{label}"), _hash_text(
                f"{position_hash}/{label}{position}"
            )
        pending += parent.children
    return path_hashes


def read_page(html: str) -> Node:
    page = dom.parse(html)
    _unmark_article_wrappers(page)
    return page


def voter(page: Node, site: str = "") -> int:
    """Return a page's deduplication key, so copies don't make its article look like boilerplate."""
    texts = (block.text for node in page.walk() for block in node.blocks)
    return _hash_text("\n".join([site, *texts]))


def list_block_occurrences(
    pages: Sequence[Node], site: str = ""
) -> Iterator[list[BlockOccurrence]]:
    """Align pages from one site and yield each page's block occurrences by slot path."""
    template = Slot("body")
    alignments = [_align_to_template(template, page) for page in pages]
    path_hashes = _hash_slot_paths(template, site)
    for page, slots in zip(pages, alignments):
        occurrences = []
        for node in page.walk():
            min_pages = (
                _MIN_PAGES_FOR_PROSE if node.label in dom.PROSE_TAGS else _MIN_PAGES
            )
            for block in node.blocks:
                text_hash = _hash_text(block.text)
                occurrences += [
                    BlockOccurrence(block.number, path, text_hash, min_pages)
                    for path in {*path_hashes[slots[node]]}
                ]
        yield occurrences


def content(page: Node, boilerplate_numbers: Container[int]) -> str:
    """Extract a page's main text, given the numbers of its boilerplate blocks."""
    content_blocks = {
        node: [
            block for block in node.blocks if block.number not in boilerplate_numbers
        ]
        for node in page.walk()
    }
    blocks = [
        block
        for node in _find_article_node(page, content_blocks).walk()
        for block in content_blocks[node]
    ]
    return "\n".join(block.text for block in sorted(blocks))


def extract_site(pages: Sequence[str]) -> list[str]:
    """Extract each page's main text using the shared template. The site must fit in memory."""
    trees = list(map(read_page, pages))
    occurrences_by_page = list(list_block_occurrences(trees))
    slot_counts, text_counts = Counter(), Counter()
    for occurrences in dict(
        zip(map(voter, reversed(trees)), reversed(occurrences_by_page))
    ).values():
        slot_counts.update({occurrence.slot for occurrence in occurrences})
        text_counts.update(
            {(occurrence.slot, occurrence.text) for occurrence in occurrences}
        )

    def is_boilerplate(occurrence: BlockOccurrence) -> bool:
        min_pages = max(
            occurrence.needed, BOILERPLATE_THRESHOLD * slot_counts[occurrence.slot]
        )
        return text_counts[occurrence.slot, occurrence.text] >= min_pages

    return [
        content(
            tree,
            {
                occurrence.number
                for occurrence in occurrences
                if is_boilerplate(occurrence)
            },
        )
        for tree, occurrences in zip(trees, occurrences_by_page)
    ]
