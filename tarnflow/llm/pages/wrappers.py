"""Wrapper induction: union-free regular expressions over a host's pages (Crescenzi et al., 2001).

The initial wrapper is inferred from the first page. Each later page is matched against it, and on
a mismatch the two are aligned: tags on only one side become optional, repeated or reordered tags
become a repeated group, and differing texts become a slot. Keys are unique among an element's
children, so matching never backtracks and a wrapper grows only when it sees new keys.
Two wrappers are aligned in the same way, so one host can be learned in parallel across tasks.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from tarnflow.llm.pages.markup import HEADINGS, TEXT, Node, tag_of

# Text counts as template text once this many distinct pages share it and none has another value.
_MIN_EVIDENCE_COUNT = 3
# Template text may also have up to this many variants, such as rotating notices or house ads.
_MAX_REPETITIONS = 5


@dataclass(eq=False)
class Element:
    """A wrapper node (a tag with its content pattern, or a text) and its observed statistics.

    Attributes:
        uses: number of nodes matched.
        chars, linked: total number of text characters, and the number inside links.
        values: checksums of the distinct text values seen, up to a cap.
        pages: checksums of the distinct pages seen, capped at enough to confirm all `values`.
    """

    key: str
    groups: list["Group"] = field(default_factory=list)
    optional: bool = False
    uses: int = 0
    chars: int = 0
    linked: int = 0
    values: list[int] = field(default_factory=list)
    pages: list[int] = field(default_factory=list)

    @property
    def children(self) -> list["Element"]:
        return [member for group in self.groups for member in group.members]

    @cached_property
    def places(self) -> dict[str, tuple[int, int]]:
        """Mapping from each child's key to its (group index, member index)."""
        return {
            member.key: (group_idx, member_idx)
            for group_idx, group in enumerate(self.groups)
            for member_idx, member in enumerate(group.members)
        }

    @cached_property
    def required(self) -> int:
        """Number of groups required in every matching node."""
        return sum(not group.optional for group in self.groups)

    @property
    def is_constant(self) -> bool:
        return len(self.values) == 1 and self.is_stock

    @property
    def is_stock(self) -> bool:
        """Whether this is template text: few distinct values across many distinct pages."""
        return 0 < _MIN_EVIDENCE_COUNT * len(self.values) <= len(self.pages)

    def walk(self) -> Iterator["Element"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def __str__(self) -> str:
        if self.key == TEXT:
            return "#constant" if self.is_constant else "#slot"
        return (
            f"<{self.key.strip()}>{''.join(map(str, self.groups))}</{tag_of(self.key)}>"
        )


@dataclass(eq=False)
class Group:
    """A single element, or a `repeated` sequence of elements, some of which may be optional."""

    members: list[Element]
    repeated: bool = False
    optional: bool = False

    @cached_property
    def required(self) -> int:
        """Number of members required in every repetition."""
        return sum(not member.optional for member in self.members)

    def __str__(self) -> str:
        body = "".join(
            f"({member})?" if member.optional else str(member)
            for member in self.members
        )
        quantifier = ("", "?", "+", "*")[2 * self.repeated + self.optional]
        return f"({body}){quantifier}" if quantifier else body


Bindings = list[tuple[Element, Node]]


def match(wrapper: Element, page: Node) -> Bindings | None:
    """Return (element, node) pairs for all of `page` in document order, or None on a mismatch."""
    bindings: Bindings = []
    return bindings if _match_node(wrapper, page, bindings) else None


def _match_node(element: Element, node: Node, bindings: Bindings) -> bool:
    """Match `node` recursively by key lookup, so elements seen only on other pages add no cost."""
    bindings.append((element, node))
    n_missing = element.required
    prev_group_idx = -1
    prev_member_idx = -1
    for child in node.children:
        if child.key not in element.places:
            return False
        group_idx, member_idx = element.places[child.key]
        group = element.groups[group_idx]
        if group_idx > prev_group_idx:
            n_missing += group.required - (not group.optional)
        elif (
            group_idx < prev_group_idx
            or member_idx <= prev_member_idx
            and not group.repeated
        ):
            return False
        elif member_idx <= prev_member_idx:
            n_missing += group.required
        member = group.members[member_idx]
        n_missing -= not member.optional
        if not _match_node(member, child, bindings):
            return False
        prev_group_idx = group_idx
        prev_member_idx = member_idx
    return not n_missing


def infer_wrapper(node: Node) -> Element:
    """Infer a wrapper from a single page, collapsing recurring siblings into repeated groups."""
    last_idx = {child.key: idx for idx, child in enumerate(node.children)}
    groups, start, end = [], 0, 0
    for idx, child in enumerate(node.children):
        end = max(end, last_idx[child.key])
        if idx == end:
            run = [infer_wrapper(sibling) for sibling in node.children[start : end + 1]]
            groups.append(
                _merge_into_group(
                    run, repeated=len(run) > 1, regular=True, optional=False
                )
            )
            start = end + 1
    return Element(node.key, groups)


def _merge_into_group(
    run: list[Element], repeated: bool, regular: bool, optional: bool
) -> Group:
    """Merge `run` into a group. Members become optional unless it repeats a `regular` sequence."""
    by_key: dict[str, list[Element]] = {}
    for element in run:
        by_key.setdefault(element.key, []).append(element)
    members = [reduce(align, elements) for elements in by_key.values()]
    is_periodic = [element.key for element in run] == list(by_key) * (
        len(run) // len(by_key)
    )
    if len(members) > 1 and not (regular and is_periodic):
        members = [replace(member, optional=True) for member in members]
    return Group(members, repeated, optional)


def align(one: Element, other: Element) -> Element:
    """Merge two wrappers and their statistics into one that matches any page either matches."""
    return Element(
        one.key,
        list(_aligned_groups(one.groups, other.groups)),
        one.optional or other.optional,
        one.uses + other.uses,
        one.chars + other.chars,
        one.linked + other.linked,
        *_truncate_evidence({*one.values, *other.values}, {*one.pages, *other.pages}),
    )


def _truncate_evidence(
    values: set[int], pages: set[int]
) -> tuple[list[int], list[int]]:
    """Keep only enough `values` and `pages` to distinguish template text from content."""
    if len(values) > _MAX_REPETITIONS:
        return sorted(values)[: _MAX_REPETITIONS + 1], []
    return sorted(values), sorted(pages)[: _MIN_EVIDENCE_COUNT * _MAX_REPETITIONS]


def _aligned_groups(left: list[Group], right: list[Group]) -> Iterator[Group]:
    """Align two group sequences, merging the shortest spans that share no keys with other spans."""

    def find_match_ends(groups: list[Group], others: list[Group]) -> list[int]:
        ends = {
            member.key: idx + 1
            for idx, other in enumerate(others)
            for member in other.members
        }
        return [
            max(ends.get(member.key, 0) for member in group.members) for group in groups
        ]

    ends_in_right = find_match_ends(left, right)
    ends_in_left = find_match_ends(right, left)
    i = j = 0
    while i < len(left) or j < len(right):
        if i < len(left) and not ends_in_right[i]:
            yield replace(left[i], optional=True)
            i += 1
        elif not ends_in_left[j]:
            yield replace(right[j], optional=True)
            j += 1
        else:
            ends, next_ends = None, (i + 1, j + 1)
            while ends != next_ends:
                ends = next_ends
                next_ends = (
                    max(ends[0], *ends_in_left[j : ends[1]]),
                    max(ends[1], *ends_in_right[i : ends[0]]),
                )
            yield _merge_sides(left[i : ends[0]], right[j : ends[1]])
            i, j = ends


def _merge_sides(*sides: list[Group]) -> Group:
    """Merge two spans into a group. A plain sequence counts as one repetition of the other side."""
    irregular = [
        len(side) > 1 and any(g.repeated or g.optional for g in side) for side in sides
    ]
    groups = [group for side in sides for group in side]
    return _merge_into_group(
        [member for group in groups for member in group.members],
        repeated=len(groups) > 2 or any(group.repeated for group in groups),
        regular=not any(irregular),
        optional=any(all(group.optional for group in side) for side in sides),
    )


def update_text_stats(bindings: Bindings) -> None:
    """Update the statistics of the matched elements with one page's text."""
    checksums: dict[Element, int] = {}
    longest_text, headings = "", []
    for element, node in bindings:
        element.uses += 1
        if node.text:
            element.chars += len(node.text)
            element.linked += node.linked
            longest_text = (
                node.text if len(node.text) > len(longest_text) else longest_text
            )
            if len(element.values) <= _MAX_REPETITIONS:
                checksums[element] = zlib.crc32(
                    node.text.encode(), checksums.get(element, 0)
                )
        elif node.key[:2] in HEADINGS:
            headings += [child.text for child in node.children]
    # Count duplicates of an article as one page, or its text would be mistaken for template text.
    page_hash = (
        zlib.crc32("".join([longest_text, *headings]).encode()) if checksums else 0
    )
    for element, checksum in checksums.items():
        element.values, element.pages = _truncate_evidence(
            {*element.values, checksum}, {*element.pages, page_hash}
        )


def wrapper_of(page: Node) -> Element:
    """Infer a wrapper from `page` and populate it with that page's text statistics."""
    wrapper = infer_wrapper(page)
    update_text_stats(match(wrapper, page))
    return wrapper


def to_json(wrapper: Element) -> str:
    def get_field_values(obj: Element | Group) -> list:
        return [getattr(obj, name) for name in obj.__match_args__]

    return json.dumps(wrapper, default=get_field_values, separators=(",", ":"))


def from_json(text: str) -> Element:
    def build_element(key: str, groups: list, *fields) -> Element:
        decoded = [
            Group([build_element(*m) for m in members], *flags)
            for members, *flags in groups
        ]
        return Element(key, decoded, *fields)

    return build_element(*json.loads(text))
