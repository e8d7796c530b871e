"""Wrapper induction: infer the layout shared by a host's pages using simple tree matching.

Each page's DOM tree is aligned with the current wrapper, and unmatched nodes become new slots. Text
that is identical in a slot on nearly all pages is template text; variable text is candidate content.
Adverts, menus and comments also vary, so a slot is kept only if it is in the region containing most
of the variable text, has low link density, and is not marked up as boilerplate.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from unspent.llm.dom import CONTAINER_TAGS, HEADING_TAGS, TextBlock, Label, Node

# Text is template text if it appears in a slot on at least this fraction of the slot's pages.
_TEMPLATE_TEXT_THRESHOLD = 0.9
# Minimum pages to detect template text. Higher in articles, where a false positive drops content.
_MIN_PAGES = 2
_MIN_PAGES_IN_ARTICLE = 5
# Minimum fraction of the variable text a child must contain to become the content region.
_REGION_SHARE = 0.7
_SEMANTIC_REGION_SHARE = 0.25

_MAIN_CONTENT_TAGS = {"article", "main"}


@dataclass(slots=True, eq=False)
class Slot:
    """A node in the wrapper tree, with statistics from the page nodes aligned to it."""

    label: Label
    in_article: bool = False
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    pages_by_text: Counter[str] = field(default_factory=Counter)
    link_surplus: int = 0
    prose: int = 0
    is_excluded: bool = False
    holds_article: bool = False

    def is_template(self, text: str) -> bool:
        """Return whether the text repeats in this slot often enough to be template text."""
        min_pages = _MIN_PAGES_IN_ARTICLE if self.in_article else _MIN_PAGES
        return self.pages_by_text[text] >= max(
            min_pages, _TEMPLATE_TEXT_THRESHOLD * self.pages
        )

    @property
    def is_menu(self) -> bool:
        """Whether this slot is mostly link text and is neither a paragraph nor a heading."""
        return (
            self.link_surplus > 0
            and self.label.tag != "p"
            and self.label.tag not in HEADING_TAGS
        )


Matching = tuple[int, tuple]


def match_trees(node: Node, slot: Slot) -> Matching:
    """Find the best top-down alignment that preserves sibling order (simple tree matching).

    Matching labels score 1, plus 1 if the slot already contains the node's text. Returns the score
    and a (child index, slot index, nested matches) tuple for each matched child.
    """
    dp_row: list[Matching] = [(0, ())] * (len(slot.children) + 1)
    for i, child in enumerate(node.children):
        prev_row, dp_row = dp_row, dp_row[:1]
        for j, child_slot in enumerate(slot.children):
            best = (
                dp_row[-1] if dp_row[-1][0] >= prev_row[j + 1][0] else prev_row[j + 1]
            )
            if child.label == child_slot.label:
                score, matches = match_trees(child, child_slot)
                if prev_row[j][0] + score > best[0]:
                    best = prev_row[j][0] + score, (*prev_row[j][1], (i, j, matches))
            dp_row.append(best)
    has_same_text = bool(node.blocks) and node.blocks[0].text in slot.pages_by_text
    return dp_row[-1][0] + 1 + has_same_text, dp_row[-1][1]


class Wrapper:
    """The layout inferred from one host's pages. Pages with duplicate text are counted once."""

    def __init__(self, pages: Sequence[Node]) -> None:
        self.root = Slot(Label("body"))
        self._slot_of: dict[Node, Slot] = {}
        seen = set()
        for page in pages:
            nodes = _iter_non_boilerplate_nodes(page)
            content = tuple(block.text for node in nodes for block in node.blocks)
            self._merge(
                page, self.root, match_trees(page, self.root)[1], content not in seen
            )
            seen.add(content)
        _score_slots(self.root)

    def main_text(self, page: Node) -> str:
        """Extract the main content of one of the input pages, one block per line in page order."""
        region = self._region(page)
        blocks = list(self._blocks(region))
        content = [block for slot, block in blocks if not slot.is_template(block.text)]
        if region is not page and 2 * _count_chars(content) < _count_chars(
            block for _, block in blocks
        ):
            # Most of the article repeats across pages, so they are near-duplicates. Keep all of it.
            content = [block for _, block in blocks]
        if content and not any(slot.label.tag == "h1" for slot, _ in blocks):
            content += self._headline(page, before=min(content))
        return "\n".join(block.text for block in sorted(content))

    def _merge(
        self, node: Node, slot: Slot, matches: tuple, update_stats: bool
    ) -> None:
        self._slot_of[node] = slot
        if update_stats:
            slot.pages += 1
            slot.pages_by_text.update({block.text for block in node.blocks})
            slot.link_surplus += sum(
                2 * b.link_chars - len(b.text) for b in node.blocks
            )
        matched_slots = {
            i: (slot.children[j], child_matches) for i, j, child_matches in matches
        }
        position = 0
        for i, child in enumerate(node.children):
            if i in matched_slots:
                child_slot, child_matches = matched_slots[i]
                position = slot.children.index(child_slot, position)
            else:
                in_article = slot.in_article or child.label.tag in _MAIN_CONTENT_TAGS
                child_slot, child_matches = Slot(child.label, in_article), ()
                slot.children.insert(position, child_slot)
            position += 1
            self._merge(child, child_slot, child_matches, update_stats)

    def _region(self, node: Node) -> Node:
        """Find the main content region: the deepest container with most of the variable text."""
        while node.label.tag != "article":
            candidates = [
                child for child in node.children if self._slot_of[child].prose
            ]
            if not candidates:
                break
            child = max(candidates, key=self._prose_per_page)
            sibling_labels = [
                sibling.label for sibling in candidates if sibling is not child
            ]
            if self._slot_of[child].holds_article:
                min_share = _SEMANTIC_REGION_SHARE
            elif any(
                label == child.label or label == Label("p") for label in sibling_labels
            ):
                break  # The article continues in a sibling node.
            else:
                min_share = _REGION_SHARE
            meets_threshold = self._prose_per_page(
                child
            ) >= min_share * self._prose_per_page(node)
            if child.label.tag not in CONTAINER_TAGS or not meets_threshold:
                break
            node = child
        return node

    def _prose_per_page(self, node: Node) -> float:
        slot = self._slot_of[node]
        return slot.prose / max(slot.pages, 1)

    def _blocks(self, node: Node) -> Iterator[tuple[Slot, TextBlock]]:
        slot = self._slot_of[node]
        if not slot.is_excluded:
            if not slot.is_menu:
                yield from ((slot, block) for block in node.blocks)
            for child in node.children:
                yield from self._blocks(child)

    def _headline(self, page: Node, before: TextBlock) -> list[TextBlock]:
        """Find the last non-template ``h1`` before the content, often outside the content region."""
        non_boilerplate = set(_iter_non_boilerplate_nodes(page))
        headlines = [
            block
            for node in page.walk()
            if node.label.tag == "h1"
            if (slot := self._slot_of[node]).in_article
            or slot.pages > 1
            or node in non_boilerplate
            for block in node.blocks
            if block < before and not slot.is_template(block.text)
        ]
        return sorted(headlines)[-1:]


def _score_slots(slot: Slot) -> set[str]:
    """Flag excluded slots, compute each slot's variable text length and return the retained tags."""
    tags = {slot.label.tag}.union(*map(_score_slots, slot.children))
    # A page-wide form, or a container with a class such as "has-sidebar", is not itself boilerplate.
    tag, names, is_boilerplate = slot.label
    wraps_page = "main" in tags or {"h1", "article"} <= tags
    wraps_page |= {"h1", "p"} <= tags and (tag == "form" or "sidebar" in names)
    slot.is_excluded = is_boilerplate and not (wraps_page and tag in CONTAINER_TAGS)
    if slot.is_excluded:
        return set()
    own_chars = sum(
        len(text) * n
        for text, n in slot.pages_by_text.items()
        if not slot.is_template(text)
    )
    slot.prose = own_chars * (not slot.is_menu) + sum(
        child.prose for child in slot.children
    )
    slot.holds_article = not tags.isdisjoint(_MAIN_CONTENT_TAGS)
    return tags


def _iter_non_boilerplate_nodes(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        if not child.label.is_furniture or len(node.children) == 1:
            yield from _iter_non_boilerplate_nodes(child)


def _count_chars(blocks: Iterable[TextBlock]) -> int:
    return sum(len(block.text) for block in blocks)
