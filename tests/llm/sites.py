"""Generate synthetic websites from random templates, with the expected article text per page."""

import random

from tests.llm.texts import make_prose

NAMING_SCHEMES = ("tags", "classes", "meaningless", "nameless")

_TAGS = {"header": "header", "menu": "nav", "sidebar": "aside", "footer": "footer"}
_TAGS |= {"story": "article", "content": "main"}
# HTML template for each article block type, with one placeholder per text segment.
_BLOCKS = {
    "paragraph": "<p>{}</p>",
    "heading": "<h2>{}</h2>",
    "list": "<ul><li>{}</li><li>{}</li></ul>",
    "quote": "<blockquote><p>{}</p></blockquote>",
    "code": "<pre><code>{}</code></pre>",
    "table": "<table><tr><th>{}</th><th>{}</th></tr><tr><td>{}</td><td>{}</td></tr></table>",
    "figure": '<figure><img src="a.png"><figcaption>{}</figcaption></figure>',
}
_OPTIONS = (
    "body_box title_box title_outside sections advert_inside rotating_notice related_inside "
    "share_bar form_inside comments comments_inside comment_list sidebar sidebar_first frame "
    "inline_links"
).split()


class SiteTemplate:
    """A page template that uses one of the `NAMING_SCHEMES` and a random set of layout options."""

    def __init__(self, seed: int, naming_scheme: str):
        rng = random.Random(seed)
        self.seed, self.naming = seed, naming_scheme
        self.options = {option for option in _OPTIONS if rng.random() < 0.4}
        self.kinds = ["paragraph"] * 6 + rng.sample(sorted(_BLOCKS), 3)

    def page(self, page_number: int) -> tuple[str, str]:
        """Return a page's HTML and its expected article text."""
        self._random = random.Random(f"{self.seed} {page_number}")
        title = self._words(3, 9)
        body, texts = self._body()
        heading = self._box_if("title_box", "lead", f"<h1>{title}</h1>")
        article_footer = self._only(
            "share_bar", self._box("share", self._links(["Mail", "Print"]))
        )
        article_footer += self._only("related_inside", self._related())
        article_footer += self._only(
            "form_inside", "<form><p>Get our letter.</p><input></form>"
        )
        comments = self._only("comments", self._comments())
        if "comments_inside" in self.options:
            article_footer = article_footer + comments
            comments = ""
        article = self._box_if("body_box", "text", body) + article_footer
        if "title_outside" in self.options:
            article = heading + self._box("story", article)
        else:
            article = self._box("story", heading + article)
        columns = [
            self._box("content", article + comments),
            self._only("sidebar", self._sidebar()),
        ]
        if "sidebar_first" in self.options:
            columns.reverse()
        menu = self._box("menu", self._links(["Home", "All the news", "About us"]))
        parts = [
            self._box(
                "cookie", "<p>This site stores cookies, as nearly all sites do.</p>"
            ),
            self._box("header", f'<a href="/">Site {self.seed}</a>{menu}'),
            self._box_if("frame", "columns", "".join(columns)),
            self._box(
                "footer", f"<p>All rights reserved.</p><p>{self._words(5, 12)}</p>"
            ),
        ]
        html = f"<html><head><title>{title}</title></head><body>{''.join(parts)}</body></html>"
        return html, "\n\n".join([title, *texts])

    def _body(self) -> tuple[str, list[str]]:
        block_types = [
            "paragraph",
            *self._random.choices(self.kinds, k=self._random.randrange(9)),
        ]
        blocks, texts = [], []
        for block_type in block_types:
            word_limits = (8, 90) if block_type == "paragraph" else (2, 14)
            block_texts = [
                self._words(*word_limits)
                for _ in range(_BLOCKS[block_type].count("{}"))
            ]
            rendered = (
                map(self._with_link, block_texts)
                if block_type == "paragraph"
                else block_texts
            )
            blocks.append(_BLOCKS[block_type].format(*rendered))
            texts += block_texts
        notice = make_prose(self._random.randrange(3), 15)
        boilerplate = {
            "advert_inside": self._box(
                "ad", f'<a href="/buy">{self._words(4, 12)}</a>'
            ),
            "rotating_notice": self._box("notice", f"<p>{notice}</p>"),
        }
        for option in sorted(self.options & set(boilerplate)):
            blocks[self._random.randrange(len(blocks))] += boilerplate[option]
        if "sections" in self.options:
            sections = (
                "".join(blocks[start : start + 3]) for start in range(0, len(blocks), 3)
            )
            blocks = [f"<section>{section}</section>" for section in sections]
        return "".join(blocks), texts

    def _comments(self) -> str:
        entries = [
            self._box("author", self._words(2, 2)) + f"<p>{self._words(10, 90)}</p>"
            for _ in range(self._random.randrange(6))
        ]
        if "comment_list" in self.options:
            comments_html = (
                f"<ol>{''.join(f'<li>{entry}</li>' for entry in entries)}</ol>"
            )
        else:
            comments_html = "".join(self._box("comment", entry) for entry in entries)
        return self._box("comments", f"<h3>{len(entries)} answers</h3>{comments_html}")

    def _related(self) -> str:
        titles = [self._words(4, 9) for _ in range(3)]
        return self._box("related", f"<h3>Read on</h3>{self._links(titles)}")

    def _sidebar(self) -> str:
        teasers = (
            f'<h4><a href="/x">{self._words(3, 6)}</a></h4><p>{self._words(10, 40)}</p>'
            for _ in range(3)
        )
        return self._box(
            "sidebar", "".join(self._box("teaser", teaser) for teaser in teasers)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return make_prose(
            self._random.random(), self._random.randint(min_words, max_words)
        )

    def _with_link(self, text: str) -> str:
        first, rest = text.split(" ", 1)
        return (
            self._only("inline_links", f'<a href="/y">{first}</a>\n <em>{rest}</em>')
            or text
        )

    def _links(self, labels: list[str]) -> str:
        return f"<ul>{''.join(f'<li><a href=/z>{label}</a></li>' for label in labels)}</ul>"

    def _only(self, option: str, html: str) -> str:
        return html if option in self.options else ""

    def _box_if(self, option: str, role: str, html: str) -> str:
        return self._box(role, html) if option in self.options else html

    def _box(self, role: str, html: str) -> str:
        if self.naming == "tags" and role in _TAGS:
            return f"<{_TAGS[role]}>{html}</{_TAGS[role]}>"
        if self.naming == "nameless":
            return f"<div>{html}</div>"
        if self.naming == "meaningless":
            role = "".join(random.Random(f"{self.seed} {role}").choices("qxzjkw", k=7))
        return f'<div class="{role}">{html}</div>'
