"""Identify the slots of a wrapper that contain the article text.

The article is the region with the most non-link text that varies across a host's pages. Weights are averaged
over all pages of the host, so a short article is not outweighed by a long ad or comment thread.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from linkgauge.llm.markup import FURNITURE_MARK, HEADING_TAGS, MARKS, TextBlock
from linkgauge.llm.wrappers import (
    LINK,
    PROSE_TAGS,
    TEXT,
    Pattern,
    align,
    literal,
    resemblance,
)

# Text counts as template text if it is in the same slot on at least this many pages and half of the host's pages.
MIN_TEMPLATE_PAGES = 4
# Weight applied to template text and to text in record lists, such as comments, when scoring article candidates.
DISCOUNT_FACTOR = 0.1
# Score multiplier for containing a headline or a landmark element (<article> or <main>).
LANDMARK_BONUS = 4
# Siblings of the top-scoring container are included in the article if they reach this fraction of its weight.
MIN_SIBLING_SHARE = 0.25
# Tags that label the content after them, and tags for list items or cells. Both legitimately recur across articles.
CAPTION_TAGS = HEADING_TAGS - {"h1"} | {"caption", "dt", "summary", "th"}
CELL_TAGS = frozenset(("dd", "li", "pre", "td"))


class NodeWeight(NamedTuple):
    """A node's mean character count per page by text category, excluding boilerplate descendants."""

    varying: float
    fixed: float
    in_records: float
    linked: float
    has_headline: bool
    has_landmark: bool
    template: frozenset[tuple[int, int]]

    @property
    def prose(self) -> float:
        return self.varying + DISCOUNT_FACTOR * (self.fixed + self.in_records)

    @property
    def claim(self) -> float:
        return (self.prose + 1) * LANDMARK_BONUS ** (
            self.has_headline + self.has_landmark
        )


NodeWeights = dict[Pattern, NodeWeight | None]


def compute_node_weights(wrapper: Pattern) -> NodeWeights:
    """Return the weight of each wrapper node, or ``None`` for boilerplate (nodes labeled as such, and link lists).

    An ambiguous boilerplate label is ignored if the node contains most of the host's varying text or looks like
    an article section.
    """
    nodes = list(wrapper.walk())[::-1]
    weights = {}
    n_chars = {}
    prose_chars = {}
    for node in nodes:
        weights[node] = _compute_own_weight(
            node, node.n_pages >= max(MIN_TEMPLATE_PAGES, wrapper.n_pages / 2)
        )
        n_chars[node] = node.n_chars + sum([n_chars[child] for child in node.children])
        child_prose_chars = [
            prose_chars[child]
            for child in node.children
            if child.label[-1] != FURNITURE_MARK and not _is_record(child)
        ]
        prose_chars[node] = weights[node].varying * node.n_pages + sum(
            child_prose_chars
        )

    def is_boilerplate(node: Pattern, weight: NodeWeight) -> bool:
        has_article_signal = weight.has_headline or weight.has_landmark
        # An entire page is often wrapped in a form, or in an element named after a sidebar it also contains.
        page_share = (
            n_chars[node] / node.n_pages / max(n_chars[wrapper] / wrapper.n_pages, 1)
        )
        if node.label[-1] in MARKS and not (
            has_article_signal and page_share > (0.5 if weight.has_headline else 0.9)
        ):
            is_chapter = (
                _is_chapter(node)
                and weight.varying > weight.fixed + weight.in_records + weight.linked
            )
            if node.label[-1] == FURNITURE_MARK or not (
                is_chapter or 2 * prose_chars[node] > prose_chars[wrapper]
            ):
                return True
        is_menu = weight.linked > weight.varying + weight.fixed + weight.in_records
        return (
            is_menu
            and not has_article_signal
            and _get_tag(node) not in (TEXT, LINK, "p", *HEADING_TAGS)
        )

    for node in nodes:
        weight = _add_child_weights(node, weights) if node.children else weights[node]
        weights[node] = None if is_boilerplate(node, weight) else weight
    return weights


def extract_article_text(
    page: Pattern,
    blocks: list[TextBlock],
    wrapper: Pattern,
    wrapper_weights: NodeWeights,
) -> str:
    """Join the article's text blocks in page order, selecting them with the wrapper's weights.

    Nodes missing from the wrapper are weighted from the page itself. Text found in the same slot on all of the
    host's pages is dropped as boilerplate, unless it is a caption or cell of the article.
    """
    node_matches = dict(_match_nodes(page, wrapper))
    weights = (
        {}
        if all(node in node_matches for node in page.walk())
        else compute_node_weights(page)
    )
    weights |= {
        node: wrapper_weights[wrapper_node]
        for node, wrapper_node in node_matches.items()
    }
    slots = [(slot, weights[slot]) for slot in _find_article_slots(page, weights)]
    # If most of the article text is fixed, the host's pages are duplicates rather than instances of a template.
    has_template = sum(weight.fixed - weight.varying for _, weight in slots) < 0
    selected_indices, template_slots = [], {}
    for slot, weight in slots:
        for index in slot.blocks:
            if (
                has_template
                and weight.template
                and literal(blocks[index]) in weight.template
            ):
                template_slots[index] = slot
            else:
                selected_indices.append(index)
    if template_slots and selected_indices:
        first = min(selected_indices)
        last = max(selected_indices)
        parent_tags = {
            child: _get_tag(node)
            for node in page.walk()
            for child in node.children
            if child.blocks
        }
        for index, slot in template_slots.items():
            if (parent_tags[slot] in CAPTION_TAGS and index < last) or (
                parent_tags[slot] in CELL_TAGS and first < index < last
            ):
                selected_indices.append(index)
    return " ".join(blocks[index].text for index in sorted(selected_indices))


def _compute_own_weight(node: Pattern, is_common: bool) -> NodeWeight:
    template = node.literals if is_common else frozenset()
    unlinked = (node.n_chars - node.link_chars) / node.n_pages
    fixed = min(sum([length for _, length in template]), unlinked)
    varying = unlinked - fixed
    linked = node.link_chars / node.n_pages
    has_headline = 2 * node.n_titles > node.n_pages and varying + linked > 0
    has_landmark = _get_tag(node) in ("article", "main") and not node.repeated
    return NodeWeight(varying, fixed, 0.0, linked, has_headline, has_landmark, template)


def _add_child_weights(node: Pattern, weights: NodeWeights) -> NodeWeight:
    *char_counts, has_headline, has_landmark, template = weights[node]
    for child in node.children:
        if child_weight := weights[child]:
            frequency = min(child.n_pages / node.n_pages, 1)
            char_counts = [
                count + frequency * child_count
                for count, child_count in zip(char_counts, child_weight, strict=False)
            ]
            has_headline = has_headline or child_weight.has_headline
            has_landmark = has_landmark or child_weight.has_landmark
    varying, fixed, in_records, linked = char_counts
    # A heading that is identical on every page is the site name, not a headline.
    has_headline = (has_headline or _get_tag(node) == "h1") and varying + linked > 0
    if _is_record(node):
        varying, in_records = 0.0, in_records + varying
    return NodeWeight(
        varying, fixed, in_records, linked, has_headline, has_landmark, template
    )


def _get_tag(node: Pattern) -> str:
    return node.label.partition(".")[0].rstrip(MARKS)


def _is_record(node: Pattern) -> bool:
    """Return whether a node is a self-contained entry in a repeated list, such as a comment with its author."""
    if not (node.repeated and node.children):
        return False
    tag = _get_tag(node)
    fields = [
        child
        for child in node.children
        if tag != "li" or _get_tag(child) not in ("ul", "ol", "pre", "br", LINK)
    ]
    has_fields = tag in ("div", "li") and len(fields) > 1 and not _is_section(node)
    return has_fields or tag == "article"


def _is_section(node: Pattern) -> bool:
    """Return whether a container starts with an h1-h3 heading or has only unnamed prose, like an article section."""
    is_plain_prose = all(
        child.label in PROSE_TAGS and child.label not in (TEXT, LINK, "h4", "h5", "h6")
        for child in node.children
    )
    return is_plain_prose or _get_tag(node.children[0]) in ("h1", "h2", "h3")


def _is_chapter(node: Pattern) -> bool:
    """Return whether a node is a ``<section>`` with a heading followed only by unnamed prose elements."""
    if _get_tag(node) != "section" or len(node.children) < 2:
        return False
    return _get_tag(node.children[0]) in HEADING_TAGS and all(
        child.label in PROSE_TAGS for child in node.children[1:]
    )


def _match_nodes(page: Pattern, wrapper: Pattern) -> Iterator[tuple[Pattern, Pattern]]:
    """Yield matching ``(page node, wrapper node)`` pairs. Nodes in a repeated group can match in any order."""
    stack = [(page, wrapper)]
    while stack:
        node, wrapper_node = stack.pop()
        yield node, wrapper_node
        for child, wrapper_child in (
            align(node.children, wrapper_node.children) if node.children else ()
        ):
            if child and not wrapper_child:
                candidates = [
                    other
                    for other in wrapper_node.children
                    if other.repeated and other.label == child.label
                ]
                wrapper_child = max(
                    candidates, key=partial(resemblance, child), default=None
                )
            if child and wrapper_child:
                stack.append((child, wrapper_child))


def _find_article_slots(node: Pattern, weights: NodeWeights) -> Iterator[Pattern]:
    """Yield the article's slots by descending into the top-ranked container until a node directly contains prose."""

    def rank_key(child: Pattern) -> tuple[bool, bool, float]:
        return (
            weights[child].has_headline and weights[child].has_landmark,
            _get_tag(child) == "main",
            weights[child].claim,
        )

    while True:
        content_nodes = [child for child in node.children if weights[child]]
        containers = [
            child for child in content_nodes if _get_tag(child) not in PROSE_TAGS
        ]
        best = max(containers, key=rank_key, default=None)
        if (
            not best
            or _get_tag(node) == "article"
            or _is_content_spread(content_nodes, best, weights)
        ):
            yield from _find_body_slots(node, weights)
            return
        best_weight = weights[best]
        for sibling in containers:
            is_named = "." in sibling.label or sibling.label == "section"
            is_similar = (
                weights[sibling].prose >= MIN_SIBLING_SHARE * best_weight.prose
                and sibling.outline() == best.outline()
            )
            is_same_kind = sibling.label == best.label and (
                is_similar or is_named and _is_section(sibling)
            )
            if sibling is not best and (
                is_same_kind or (_is_chapter(best) and _is_chapter(sibling))
            ):
                yield from _find_body_slots(sibling, weights)
        if not best_weight.has_headline:
            yield from _find_lead_slots(
                node.children[: node.children.index(best)], weights
            )
        node = best


def _is_content_spread(
    content_nodes: list[Pattern], best: Pattern, weights: NodeWeights
) -> bool:
    """Return whether content is spread over sibling prose and text blocks rather than concentrated in ``best``."""

    def is_text_block(node: Pattern) -> bool:
        return all(child.label in (TEXT, LINK) for child in node.children)

    prose_weight = sum(
        weights[node].prose for node in content_nodes if _get_tag(node) in PROSE_TAGS
    )
    block_weight = sum(
        weights[node].prose
        for node in content_nodes
        if is_text_block(node) and is_text_block(best)
    )
    is_outweighed = (
        max(prose_weight / MIN_SIBLING_SHARE, block_weight * MIN_SIBLING_SHARE)
        >= weights[best].claim
    )
    return is_outweighed and not weights[best].has_landmark


def _find_lead_slots(
    preceding_nodes: list[Pattern], weights: NodeWeights
) -> Iterator[Pattern]:
    """Yield the slots of the last headline before the article body, and of the prose between the two."""
    headline_indices = [
        index
        for index, node in enumerate(preceding_nodes)
        if weights[node] and weights[node].has_headline
    ]
    if headline_indices:
        yield from _find_headline_slots(preceding_nodes[headline_indices[-1]], weights)
        for node in preceding_nodes[headline_indices[-1] + 1 :]:
            if weights[node] and _get_tag(node) in PROSE_TAGS:
                yield from _find_body_slots(node, weights)


def _find_headline_slots(root: Pattern, weights: NodeWeights) -> Iterator[Pattern]:
    return (
        slot
        for headline in _find_headlines(root)
        for slot in _find_body_slots(headline, weights)
    )


def _find_headlines(root: Pattern) -> Iterator[Pattern]:
    stack = [root]
    while stack:
        node = stack.pop()
        if _get_tag(node) == "h1" or node.n_titles:
            yield node
        else:
            stack += node.children


def _find_body_slots(root: Pattern, weights: NodeWeights) -> Iterator[Pattern]:
    """Yield all slots under ``root``, excluding boilerplate and records.

    A list followed by a paragraph counts as article content. Only the headline is kept from the article's header.
    """
    stack = [root]
    while stack:
        node = stack.pop()
        if node.blocks:
            yield node
        paragraphs = [child for child in node.children if child.label == "p"]
        for child in node.children:
            weight = weights[child]
            if not weight:
                stack += _find_headlines(child) if "header" in child.label else ()
            elif weight.in_records <= weight.varying or weight.has_headline:
                stack.append(child)
            elif _get_tag(child) in PROSE_TAGS and _last_block_index(
                [child]
            ) < _last_block_index(paragraphs):
                yield from (
                    descendant for descendant in child.walk() if descendant.blocks
                )


def _last_block_index(nodes: list[Pattern]) -> int:
    return max(
        (
            index
            for node in nodes
            for descendant in node.walk()
            for index in descendant.blocks
        ),
        default=-1,
    )
