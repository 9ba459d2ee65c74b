"""Identify which slots of a wrapper contain the article.

A template's content root is the container whose paragraphs hold the most non-link text that
varies between pages. The score is averaged over the host, so a page with a very short article and
long comments is still extracted correctly. The article is the content root plus its title and lead.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

from tarnflow.llm.pages.markup import (
    BOILERPLATE,
    BOILERPLATE_TAGS,
    HEADINGS,
    LISTS,
    PROSE,
    TEXT,
    tag_of,
)
from tarnflow.llm.pages.wrappers import Bindings, Element

# A slot above this link density is treated as a menu, unless it is a title.
_MENU_LINK_DENSITY = 0.7
# Common names for the article heading on sites that reserve h1 for the site name.
_TITLE_NAMES = ("entry-title", "post-title", "article-title", "headline")
_LIST_WEIGHT = 0.25
_TITLE_BONUS = 4
_TAG_BONUS = 4
# Bare text below this fraction of an average page is never selected as the article.
_MIN_CORE_RATIO = 0.02
_MIN_CONTAINER_RATIO = 0.1

Path = tuple[Element, ...]
# Maps each non-boilerplate element of a page to its non-boilerplate children on that page.
Outline = dict[Element, list[Element]]


def _text_elements(element: Element) -> list[Element]:
    return [slot for slot in element.walk() if slot.chars]


def _count_prose_chars(element: Element) -> int:
    return sum(
        slot.chars - slot.linked
        for slot in _text_elements(element)
        if not slot.is_constant
    )


def _is_paragraph(element: Element, parent: Element) -> bool:
    """Check for a text node, a prose element or repeated plain containers used as paragraphs."""
    if element.key == TEXT or tag_of(element.key) in PROSE:
        return True
    is_text_only = all(child.key == TEXT for child in element.children)
    return (
        is_text_only
        and element.uses > parent.uses
        and _has_contiguous_repeats(element, parent)
    )


def _has_contiguous_repeats(element: Element, parent: Element) -> bool:
    """Check that no other paragraph or paragraph container separates the element's repeats."""
    members = next(group.members for group in parent.groups if element in group.members)
    return not any(
        tag_of(descendant.key) == "p"
        for member in members
        for descendant in member.walk()
    )


def _is_list_record(element: Element, parent: Element) -> bool:
    """Check for a repeated container without subheadings, such as a comment or teaser."""
    child_tags = [tag_of(child.key) for child in element.children]
    is_container = tag_of(element.key) in ("div", "article") and (
        len(child_tags) > 1 or child_tags == [TEXT]
    )
    is_repeated = element.uses > parent.uses and tag_of(parent.key) not in PROSE
    return is_container and is_repeated and not {"h2", "h3"} & {*child_tags}


def _is_comment_thread(element: Element) -> bool:
    """Check for a container whose entries each pair a div (e.g. the author) with paragraphs."""

    def is_comment(entry: Element, parent: Element) -> bool:
        if tag_of(entry.key) in LISTS:
            return any(is_comment(item, entry) for item in entry.children)
        child_tags = {
            tag_of(child.key) for child in entry.children if _text_elements(child)
        }
        return (
            entry.uses > parent.uses
            and child_tags == {"div", "p"}
            and _always_has(entry, "div")
        )

    entries = [child for child in element.children if tag_of(child.key) not in HEADINGS]
    is_container = tag_of(element.key) == "div" and bool(entries)
    return is_container and all(is_comment(entry, element) for entry in entries)


def _is_boilerplate_container(element: Element) -> bool:
    """Check for a container with only site boilerplate text, even inside an article."""
    is_container = tag_of(element.key) == "div" and not any(
        map(_is_title, element.walk())
    )
    return is_container and all(slot.is_stock for slot in _text_elements(element))


def _is_title(element: Element) -> bool:
    tag, _, names = element.key.partition(" ")
    return tag == "h1" or tag == "h2" and names in _TITLE_NAMES


def _is_insert(element: Element, parent: Element) -> bool:
    """Check for non-article content embedded in or placed next to an article."""
    return (
        _is_list_record(element, parent)
        or _is_comment_thread(element)
        or _is_boilerplate_container(element)
    )


def _always_has(element: Element, tag: str) -> bool:
    required_children = (
        child
        for group in element.groups
        if not group.optional
        for child in group.members
    )
    return any(tag_of(child.key) == tag for child in required_children)


class ArticleReader:
    """Extracts the article from each page parsed by a given wrapper.

    Elements are classified once, using the whole wrapper. Extraction then visits only the
    elements present on the page.
    """

    def __init__(self, wrapper: Element):
        self.wrapper = wrapper
        self._page_prose = _count_prose_chars(wrapper) / max(wrapper.uses, 1)
        self._paths = {path[-1]: path for path in self._paths_below((wrapper,))}
        self._is_paragraph = cache(_is_paragraph)
        self._is_insert = cache(_is_insert)
        self._always_has = cache(_always_has)
        title_paths = [
            path for e, path in self._paths.items() if _is_title(e) and self._varies(e)
        ]
        self._first_title = {
            container: title_path
            for title_path in reversed(title_paths)
            for container in title_path
        }
        self._title_boxes = {
            container for title_path in title_paths for container in title_path[-3:]
        }
        self._after_title = {
            e
            for container in self._first_title
            for e in self._following_titles(container)
        }
        mean_text_lengths = {
            element: self._paragraph_text(element) / max(element.uses, 1)
            for element, path in self._paths.items()
            if len(path) == 1 or not _is_paragraph(element, path[-2])
        }
        min_text_length = _MIN_CORE_RATIO * min(
            self._page_prose, max(mean_text_lengths.values())
        )
        self._scores = {
            candidate: text_length * self._bonus(self._paths[candidate])
            for candidate, text_length in mean_text_lengths.items()
            if text_length
            > (
                0
                if any(tag_of(c.key) in PROSE for c in candidate.children)
                else min_text_length
            )
        }

    def read(self, bindings: Bindings) -> str:
        """Return the article text around the page's highest-scoring content root.

        The body is present on every page, so it is skipped if it yields no text.
        """
        outline: Outline = {
            element: [] for element, _ in bindings if element in self._paths
        }
        for element in outline:
            if element is not self.wrapper:
                outline[self._paths[element][-2]].append(element)
        candidates = [element for element in outline if element in self._scores]
        for candidate in sorted(candidates, key=self._scores.__getitem__, reverse=True):
            slots = set(self._article_slots(candidate, outline))
            blocks = [node.text for element, node in bindings if element in slots]
            if blocks or candidate is not self.wrapper:
                return "\n\n".join(blocks)
        return ""

    def _paths_below(self, path: Path) -> Iterator[Path]:
        """Yield the path to each element, skipping boilerplate subtrees."""
        yield path
        for child in path[-1].children:
            if not self._is_furniture(child, path):
                yield from self._paths_below((*path, child))

    def _is_furniture(self, element: Element, ancestors: Path) -> bool:
        tag = tag_of(element.key)
        if (
            tag not in BOILERPLATE_TAGS
            and tag != "form"
            and not element.key.endswith(BOILERPLATE)
        ):
            return False
        subtree_tags = {tag_of(descendant.key) for descendant in element.walk()}
        if tag == "header":
            in_article = any(
                tag_of(ancestor.key) in ("article", "main") for ancestor in ancestors
            )
            return not (in_article and subtree_tags & {"h1", "h2"})
        # A form, or a container named "sidebar-left", may wrap the whole page.
        content_tags = {"h1", "main", "article"} if tag == "form" else {"h1", "main"}
        is_large = (
            _count_prose_chars(element)
            > _MIN_CONTAINER_RATIO * self._page_prose * element.uses
        )
        is_page_container = (
            subtree_tags & content_tags and "p" in subtree_tags and is_large
        )
        return tag in BOILERPLATE_TAGS or not is_page_container

    @staticmethod
    def _varies(element: Element) -> bool:
        return not all(slot.is_constant for slot in _text_elements(element))

    def _children(self, element: Element) -> list[Element]:
        return [child for child in element.children if child in self._paths]

    def _paragraph_text(self, element: Element) -> float:
        if element.key == TEXT:
            return (
                0
                if element.linked > _MENU_LINK_DENSITY * element.chars
                else _count_prose_chars(element)
            )
        paragraphs = [
            child for child in self._children(element) if _is_paragraph(child, element)
        ]
        weight = _LIST_WEIGHT if tag_of(element.key) in LISTS else 1
        return weight * sum(map(self._paragraph_text, paragraphs))

    def _bonus(self, path: Path) -> int:
        """Return the score multiplier for being near a title or within `article` or `main`."""
        is_near_title = path[
            -1
        ] in self._title_boxes or not self._after_title.isdisjoint(path)
        non_repeated_tags = {
            tag_of(child.key)
            for parent, child in pairwise(path)
            if child.uses <= parent.uses
        }
        return _TITLE_BONUS**is_near_title * _TAG_BONUS ** len(
            non_repeated_tags & {"article", "main"}
        )

    def _following_titles(self, container: Element) -> Iterator[Element]:
        """Yield children that follow a title and have far more prose than any sibling in between."""
        max_chars_since_title = None
        for child in self._children(container):
            prose_chars = _count_prose_chars(child)
            if max_chars_since_title is not None:
                if 4 * max_chars_since_title < prose_chars:
                    yield child
                max_chars_since_title = max(max_chars_since_title, prose_chars)
            if child in self._first_title:
                max_chars_since_title = -1

    def _article_slots(
        self, content_root: Element, outline: Outline
    ) -> Iterator[Element]:
        """Yield the slots of the content root or its enclosing `article`.

        If that element has no title, also yield the slots of the nearest one.
        """
        path = self._paths[content_root]
        article_root = next(
            (e for e in reversed(path) if tag_of(e.key) == "article"), content_root
        )
        yield from self._slots_in(
            article_root, path, outline, paragraphs_only=article_root is self.wrapper
        )
        for section in self._sections_beside(path, outline):
            yield from self._slots_in(
                section, self._paths[section], outline, paragraphs_only=False
            )
        if self._first_title and article_root not in self._first_title:
            title_path = next(
                self._first_title[e] for e in reversed(path) if e in self._first_title
            )
            title_container = (
                title_path[-1] if title_path[-2] is self.wrapper else title_path[-2]
            )
            yield from self._slots_in(
                title_container, path, outline, paragraphs_only=True
            )
            if title_container is path[-2]:
                # An ad may have split the text under a title across several containers.
                for child in outline[title_container]:
                    if self._always_has(child, "p") and not self._is_insert(
                        child, title_container
                    ):
                        yield from self._slots_in(
                            child, path, outline, paragraphs_only=True
                        )

    @staticmethod
    def _sections_beside(content_path: Path, outline: Outline) -> list[Element]:
        """Return all sections of the parent if the content root is a repeated `section`.

        This includes sections that contain only a list or a table.
        """
        if (
            tag_of(content_path[-1].key) != "section"
            or content_path[-1].uses <= content_path[-2].uses
        ):
            return []
        return [
            sibling
            for sibling in outline[content_path[-2]]
            if tag_of(sibling.key) == "section"
        ]

    def _slots_in(
        self,
        element: Element,
        content_path: Path,
        outline: Outline,
        paragraphs_only: bool,
    ) -> Iterator[Element]:
        for child in outline.get(element, ()):
            is_paragraph = self._is_paragraph(child, element)
            is_content = (
                child in content_path or is_paragraph and element in content_path
            )
            if child.key == TEXT:
                is_menu = child.linked > _MENU_LINK_DENSITY * child.chars
                if _is_title(element) or not (child.is_constant or is_menu):
                    yield child
            elif is_content or not self._is_insert(child, element):
                if is_paragraph or not paragraphs_only:
                    yield from self._slots_in(
                        child, content_path, outline, paragraphs_only=False
                    )
