"""Union-free regular expressions over page tokens, and wrapper induction by alignment.

A wrapper is a nested sequence of elements and text slots, any of which may be optional or part of a repeated group.
Two wrappers are generalised by aligning them: nodes found in only one become optional, recurring or reordered nodes
become a repeated group, and text remains a literal only if it appears on every page.
"""

from __future__ import annotations

import itertools
import json
import zlib
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

from linkgauge.llm.markup import BREAK_TAGS, HEADING_TAGS, TextBlock

ROOT, TEXT, LINK = "page", "#text", "#link"
PROSE_TAGS = (
    HEADING_TAGS
    | BREAK_TAGS
    | {TEXT, LINK}
    | frozenset("p ul ol li dl dt dd blockquote pre figure figcaption".split())
)
# Unnamed containers are identified by position, unless at least this many siblings share the same structure.
MIN_UNNAMED_REPEATS = 4
MAX_NODES = 2_000
# Base alignment score for two nodes with the same label, regardless of their similarity.
MATCH_BONUS = 0.1


@dataclass(slots=True, eq=False)
class Pattern:
    """An element or text slot. ``joined`` puts it in the same repeated group as its previous sibling.

    Counts are aggregated over the ``n_pages`` pages that contain the node. ``literals`` holds the checksum and length
    of each text found in the slot on all of those pages. ``blocks`` holds the slot's block indices in a single-page
    pattern. ``parts`` is a hash of the children's outlines. Pages can nest arbitrarily deep, so traversals use an
    explicit stack instead of recursion.
    """

    label: str
    children: list[Pattern] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    n_pages: int = 0
    n_chars: int = 0
    link_chars: int = 0
    n_titles: int = 0
    literals: frozenset[tuple[int, int]] = frozenset()
    blocks: list[int] = field(default_factory=list)
    parts: int = 0

    def count_in(self, other: Pattern) -> None:
        self.n_pages += other.n_pages
        self.n_chars += other.n_chars
        self.link_chars += other.link_chars
        self.n_titles += other.n_titles
        self.literals &= other.literals

    def walk(self) -> Iterator[Pattern]:
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children

    def expression(self) -> str:
        """Render the pattern as a regular expression over tokens, e.g. ``<ul>(<li>#link</>)+(<p>#text</>)?</>``."""
        parts: list[str] = []
        stack: list[Pattern | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str) or node.label in (TEXT, LINK):
                parts.append(node if isinstance(node, str) else node.label)
                continue
            parts.append(f"<{node.label}>")
            stack.append("</>")
            group_continues = False
            for child in reversed(node.children):
                closes = (child.repeated or child.joined) and not group_continues
                opens = child.repeated and not child.joined
                stack += (
                    ")?" * child.optional + ")+" * closes,
                    child,
                    "(" * (opens + child.optional),
                )
                group_continues = child.joined
        return "".join(parts)

    def adopt(self, children: list[Pattern]) -> None:
        """Set the children and recompute the structure hash. The children's own subtrees must already be final."""
        self.children = children
        self.parts = (
            hash(frozenset([child.outline() for child in children])) if children else 0
        )

    def outline(self) -> Hashable:
        """Return the element's structural signature, ignoring the order and multiplicity of its children."""
        return self.label, self.parts


def build_page_pattern(
    tokens: Iterable[str | TextBlock | None],
) -> tuple[Pattern, list[TextBlock]]:
    """Build the wrapper for a single page and return it with the page's text blocks."""
    stack, blocks = [Pattern(ROOT)], []
    for token in (*tokens, None):
        if token is None:
            closed = stack.pop()
            closed.adopt(_collapse_repeats(closed.children, []))
        elif isinstance(token, str):
            stack[-1].children.append(Pattern(token))
            stack.append(stack[-1].children[-1])
        else:
            stack[-1].children.append(
                Pattern(
                    LINK if 2 * token.link_chars > len(token.text) else TEXT,
                    blocks=[len(blocks)],
                )
            )
            blocks.append(token)
    for node in closed.walk():
        node.n_pages = 1
        if node.blocks:
            node_blocks = [blocks[index] for index in node.blocks]
            texts, link_chars, title_flags = zip(*node_blocks, strict=True)
            node.n_chars, node.link_chars, node.n_titles = (
                sum(map(len, texts)),
                sum(link_chars),
                int(any(title_flags)),
            )
            node.literals = frozenset(map(literal, node_blocks))
    return closed, blocks


def literal(block: TextBlock) -> tuple[int, int]:
    return zlib.crc32(block.text.encode()), len(block.text)


def generalize(wrapper: Pattern, sample: Pattern) -> Pattern:
    """Generalise ``wrapper`` in place to also match ``sample``, taking ownership of the sample's nodes."""
    stack, updates = [(wrapper, sample)], []
    while stack:
        wrapper_node, sample_node = stack.pop()
        wrapper_node.count_in(sample_node)
        wrapper_node.blocks += sample_node.blocks
        wrapper_node.optional |= sample_node.optional
        wrapper_node.repeated |= sample_node.repeated
        if not (wrapper_node.children or sample_node.children):
            continue

        pairs = align(wrapper_node.children, sample_node.children)
        groups, prev_index = [], [0, 0]
        for index, pair in enumerate(pairs):
            for side, node in enumerate(pair):
                if node:
                    node.optional |= not pair[1 - side]
                    groups += [(prev_index[side], index)] if node.joined else []
                    prev_index[side] = index
        stack += filter(all, pairs)
        updates.append((wrapper_node, [left or right for left, right in pairs], groups))
    for node, children, groups in reversed(updates):
        node.adopt(_collapse_repeats(children, groups))
    return wrapper


def align(
    left: list[Pattern], right: list[Pattern]
) -> list[tuple[Pattern | None, Pattern | None]]:
    """Align two sequences in order, pairing nodes with equal labels to maximise structural similarity."""
    labels = [node.label for node in left]
    if labels == [node.label for node in right]:
        if len(set(labels)) == len(labels) or [node.parts for node in left] == [
            node.parts for node in right
        ]:
            return list(zip(left, right, strict=True))
    indices_by_label: dict[str, list[int]] = {}
    for index, node in enumerate(right):
        indices_by_label.setdefault(node.label, []).append(index)
    # The alignment is the maximum-weight increasing chain of matches. A chain is (score, -row, -column, previous chain),
    # with its last match negated so that earlier matches win ties. Entry n + 1 is the best chain so far ending at right[n].
    chains = [(0.0, 1, 1, None)] * (len(right) + 1)
    get_labels = cache(_collect_labels)
    for row, node in enumerate(left):
        if node.label in indices_by_label:
            prefix_max = list(itertools.accumulate(chains, max))
            for column in indices_by_label[node.label]:
                score = (
                    prefix_max[column][0]
                    + MATCH_BONUS
                    + _label_similarity(get_labels(node), get_labels(right[column]))
                )
                chains[column + 1] = max(
                    chains[column + 1], (score, -row, -column, prefix_max[column])
                )
    pairs, left_end, right_end = [], len(left), len(right)
    chain = max(chains)
    while chain:
        row, column, chain = -chain[1], -chain[2], chain[3]
        pairs += [(None, node) for node in reversed(right[column + 1 : right_end])]
        pairs += [(node, None) for node in reversed(left[row + 1 : left_end])]
        pairs += [(left[row], right[column])] if chain else []
        left_end, right_end = row, column
    return pairs[::-1]


def resemblance(first: Pattern, second: Pattern) -> float:
    """Return the squared Jaccard similarity of two subtrees' labels, ignoring optional labels that are not shared."""
    return _label_similarity(_collect_labels(first), _collect_labels(second))


def prune_wrapper(wrapper: Pattern) -> Pattern:
    """Limit a wrapper to ``MAX_NODES`` rare nodes by dropping those found on the fewest pages.

    Nodes found on at least half of the pages are part of the template and are kept regardless of the limit.
    """
    supports = sorted(
        (node.n_pages for node in wrapper.walk() if 2 * node.n_pages < wrapper.n_pages),
        reverse=True,
    )
    if len(supports) > MAX_NODES:
        for node in reversed(list(wrapper.walk())):
            node.adopt(
                [
                    child
                    for child in node.children
                    if child.n_pages > supports[MAX_NODES]
                ]
            )
            for index, child in enumerate(node.children):
                child.joined &= index > 0 and node.children[index - 1].repeated
    return wrapper


def to_json(wrapper: Pattern) -> str:
    """Serialise a wrapper as a flat JSON list of nodes in post-order."""

    def serialize_node(node: Pattern) -> list:
        flags = node.optional, node.repeated, node.joined
        counts = node.n_pages, node.n_chars, node.link_chars, node.n_titles
        return [node.label, len(node.children), *flags, *counts, sorted(node.literals)]

    return json.dumps(
        list(map(serialize_node, wrapper.walk()))[::-1], separators=(",", ":")
    )


def from_json(text: str) -> Pattern:
    stack: list[Pattern] = []
    for label, n_children, *scalars, literals in json.loads(text):
        node = Pattern(label, [], *scalars, frozenset(map(tuple, literals)))
        first_child = len(stack) - n_children
        node.adopt(stack[first_child:])
        stack[first_child:] = [node]
    return stack[0]


def _collect_labels(top: Pattern) -> tuple[set[str], set[str]]:
    """Return all labels in a subtree, and the required ones: those found on every page that contains ``top``."""
    nodes = list(top.walk())
    return {node.label for node in nodes}, {
        node.label for node in nodes if node.n_pages >= top.n_pages
    }


def _label_similarity(
    left: tuple[set[str], set[str]], right: tuple[set[str], set[str]]
) -> float:
    shared = left[0] & right[0]
    return (len(shared) / len(shared.union(left[1], right[1]))) ** 2


def _collapse_repeats(
    nodes: list[Pattern], groups: list[tuple[int, int]]
) -> list[Pattern]:
    """Collapse each span between recurring nodes, or between an index pair in ``groups``, into one repeated group."""
    if len(nodes) < 2:
        return nodes
    keys = [
        node.label if node.label in PROSE_TAGS or "." in node.label else node.outline()
        for node in nodes
    ]
    counts = Counter(keys)
    last_index = {key: index for index, key in enumerate(keys)}
    if len(counts) == len(nodes) and not groups:
        return nodes
    repeated_keys = {
        key
        for key, node in zip(keys, nodes, strict=True)
        if node.repeated or counts[key] >= MIN_UNNAMED_REPEATS
    }
    span_ends = [
        last_index[key] if isinstance(key, str) or key in repeated_keys else index
        for index, key in enumerate(keys)
    ]
    for start, end in groups:
        span_ends[start] = max(span_ends[start], end)

    collapsed, members, start, end = [], {}, 0, 0
    for index, (key, node) in enumerate(zip(keys, nodes, strict=True)):
        members[key] = generalize(members[key], node) if key in members else node
        end = max(end, span_ends[index])
        if index == end:
            for member_index, member in enumerate(members.values()):
                member.repeated |= end > start
                member.optional |= len(members) > 1
                member.joined = member_index > 0
            collapsed += members.values()
            members, start = {}, index + 1
    return collapsed
