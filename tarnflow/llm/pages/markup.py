"""Parse an HTML page into a well-formed tree of block elements and text nodes.

Inline markup is flattened to text, and scripts, styles and comments are dropped. Missing end tags
are inferred the way browsers infer them.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT = "#text"
# Key suffix for an element whose tag or attributes mark it as boilerplate.
BOILERPLATE = "!"
# Key suffix for an unnamed container that holds the page's main heading.
_TITLED = "#titled"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl".split())
PROSE = (
    HEADINGS | LISTS | set("p li dt dd blockquote pre figure figcaption hgroup".split())
)
BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog".split())
_BLOCK_TAGS = (
    PROSE
    | BOILERPLATE_TAGS
    | set(
        "div article main section center address details summary form fieldset".split()
    )
    | set("table caption thead tbody tfoot tr td th".split())
)
_BREAK_TAGS = frozenset("html head body hr".split())
# Start tag -> (open elements it implicitly closes, ancestors that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Words in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright discussion footer
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply responses share sharing sidebar social sponsor sponsored subscribe
    toolbar topbar""".split()
)
# Wrappers are processed recursively, so containers nested beyond this depth are flattened.
_MAX_DEPTH = 60
# The innermost levels hold the page's content blocks and are preserved at any depth.
_INNER_LEVELS = 20
_SEMANTIC_TAGS = BOILERPLATE_TAGS | {"form", "article", "main"}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|iframe|svg|select|button|template)(?=[\s>])
          [^>]*+(?<!/)> .*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Auto-generated names, and modifier or taxonomy names that do not describe the element's role.
_NON_SEMANTIC_NAME = re.compile(r"\d[a-zA-Z]|\A(?:has|with|no|tag|category)[-_]")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+\b|\d{5,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """An element or text node. `linked` is the number of text characters inside links.

    Nodes are aligned by their `key`, which starts with the tag.
    """

    key: str
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def tag_of(key: str) -> str:
    return key.partition(" ")[0]


def _identifying_names(attributes: str) -> str:
    """Return the class, id or role names that identify an element, minus page-specific numbers."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    semantic_names = " ".join(
        name for name in names if not _NON_SEMANTIC_NAME.search(name)
    )
    is_boilerplate = (
        not _BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, _NAME_WORD.findall(semantic_names))
        )
        or "hidden" in values
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return _SERIAL_NUMBER.sub("", " ".join(names[:2])).rstrip(
        "! "
    ) + BOILERPLATE * bool(is_boilerplate)


def _content_signature(node: Node) -> str:
    """Return a coarse content signature used to distinguish unnamed containers."""
    tags = [tag_of(child.key) for child in node.children]
    if "h1" in tags or any(child.key.endswith(_TITLED) for child in node.children):
        return _TITLED
    if "p" in tags:
        return "prose"
    if set(tags) == {TEXT}:
        return (
            "links"
            if 2 * node.children[0].linked > len(node.children[0].text)
            else "text"
        )
    return node.children[0].key[:40].rstrip(BOILERPLATE) if tags else "prose"


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body ")
        self.is_deep = False
        self._stack = [("body", self.root)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False
        self._muted_spans = 0

    def text(self, text: str) -> None:
        if self._muted_spans:
            return
        self._pieces.append(html.unescape(text))
        if not text.isspace():
            self._after_break = False
            self._linked += len(text.strip()) * self._in_link

    def tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close(tag) if is_end_tag else self._start(tag, attributes)
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _BREAK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "span" and self._muted_spans:
            self._muted_spans += -1 if is_end_tag else 1
        elif tag == "span" and attributes and not self._open["pre"]:
            self._muted_spans = int(
                _identifying_names(attributes).endswith(BOILERPLATE)
            )

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._linked, len(text))
                self._stack[-1][1].children.append(Node(TEXT, [], text, link_chars))
            self._pieces, self._linked = [], 0
        self._muted_spans = 0

    def close_down_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag, node = self._stack.pop()
            self._open[tag] -= 1
            if tag in PROSE:
                self._in_link = False
            elif node.key.endswith(" "):
                node.key += (
                    _content_signature(node)
                    if tag in ("div", "td", "tr", "table", "section")
                    else ""
                )

    def _start(self, tag: str, attributes: str) -> None:
        if self._stack[-1][0] == "p" or self._stack[-1][0] in HEADINGS:
            self.close_down_to(len(self._stack) - 1)
        if tag in _IMPLIED_END_TAGS:
            closable, scope = _IMPLIED_END_TAGS[tag]
            ancestors = (name for name, _ in self._stack[: -_MAX_DEPTH - 1 : -1])
            nearest = next(
                (name for name in ancestors if name in closable or name in scope), None
            )
            if nearest in closable:
                self._close(nearest)
        names = _identifying_names(attributes) if attributes else ""
        # A heading's id is a page-specific anchor, not part of the template.
        keep_names = (
            tag not in HEADINGS or names.endswith(BOILERPLATE) or "class" in attributes
        )
        node = Node(f"{tag} {names * keep_names}")
        self._stack[-1][1].children.append(node)
        self.is_deep |= len(self._stack) >= _MAX_DEPTH
        self._stack.append((tag, node))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            self.close_down_to(len(self._stack) - 1)


def _limit_depth(root: Node) -> None:
    """Replace the containers between `_MAX_DEPTH` and the innermost levels with their children.

    Boilerplate and article containers are kept unless an equivalent ancestor in that range was
    already kept. This preserves text order and the markers used to include or exclude each text.
    """
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    heights: dict[Node, int] = {}
    main_containers: set[Node] = set()
    for node in reversed(nodes):
        heights[node] = max((heights[child] + 1 for child in node.children), default=0)
        if tag_of(node.key) in ("h1", "main") or not main_containers.isdisjoint(
            node.children
        ):
            main_containers.add(node)

    stack = [(root, Node(""), 0, frozenset())]
    while stack:
        node, parent, depth, markers = stack.pop()
        children, node.children = node.children, []
        keep_node = depth < _MAX_DEPTH or heights[node] <= _INNER_LEVELS
        if not keep_node:
            tag = tag_of(node.key) if tag_of(node.key) in _SEMANTIC_TAGS else ""
            kind = tag + BOILERPLATE * node.key.endswith(BOILERPLATE)
            if kind and (marker := (kind, node in main_containers)) not in markers:
                keep_node, markers = True, markers | {marker}
        if keep_node:
            parent.children.append(node)
            parent = node
        stack += [(child, parent, depth + 1, markers) for child in reversed(children)]


def parse(page: str) -> Node:
    """Parse `page` into a tree in linear time, tolerating any malformed markup."""
    builder = _TreeBuilder()
    tokens = iter(_MARKUP.split(page))
    builder.text(next(tokens))
    for _, slash, tag, attributes, text in zip(*[tokens] * 5):
        if tag:
            builder.tag(tag.lower(), bool(slash), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    builder.close_down_to(1)
    if builder.is_deep:
        _limit_depth(builder.root)
    return builder.root
