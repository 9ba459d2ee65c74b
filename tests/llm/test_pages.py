"""Tests for wrapper inference and article extraction, using synthetic sites and comments."""

import random
from functools import reduce

import pytest

from tarnflow.llm.pages.articles import ArticleReader
from tarnflow.llm.pages.extraction import (
    absorb,
    extract_text,
    learn_wrappers,
    read_article,
)
from tarnflow.llm.pages.markup import parse
from tarnflow.llm.pages.wrappers import align, from_json, match, to_json, wrapper_of
from tests.llm.sites import NAMING_SCHEMES, SiteTemplate
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame

MENU = (
    '<a href="/">Home</a> <a href="/news">All the news</a> <a href="/us">About us</a>'
)
# (page, paragraph, comment) templates per site. Only the first uses semantic markup throughout.
SITE_TEMPLATES = {
    "named": (
        "<header><h1>The Site</h1><nav>{menu}</nav></header><div class=cookie-notice>{other}</div>"
        "<main><article><header><h1>{title}</h1><p class=byline>{other}</p></header>{body}"
        "<div class=adSlot>{other}</div><form><p>Sign up</p><input></form></article>"
        "<section id=comments>{comments}</section></main><aside><p>{other}</aside><footer>{other}",
        "<p>{}</p>",
        "<article><p>{}</p></article>",
    ),
    "meaningless": (
        "<div class=c1>{menu}</div><div class=c2><div class=c3><h1>{title}</h1><div class=c4>{body}"
        "<p class=c5>Printed on recycled pixels.</p></div></div><div class=c6>{comments}</div>"
        "<div class=c7>{other}</div></div><div class=c8>All rights reserved.</div>",
        "<p>{}",
        "<div class=c9><div class=d1>A reader</div><p>{}</p></div>",
    ),
    "nameless": (
        "<div>{menu}</div><div>{other}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>"
        "<div>All rights reserved.</div>",
        "<div>{}</div>",
        "<div><h4>A reader</h4><p>{}</p></div>",
    ),
    "blog": (
        "<div id=top><h1><a href=/>The Blog</a></h1><p>Just a blog</div><div class='post tag-ads'>"
        "<div class=head><h2 class=entry-title>{title}</h2></div><div class=text>{body}"
        "<div class=below>{comments}</div></div></div><div class=widget><p>{other}</div>",
        "<p>{}</p>",
        "<div class=one><b>A reader:</b> {}</div>",
    ),
    "table": (
        "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}</table><ul>{comments}</ul>",
        "{}<br><br>",
        "<li>{}",
    ),
}


def page(site: str, page_id: int) -> tuple[str, str]:
    """Return the HTML and expected article. Some articles are much shorter than their comments."""
    layout, paragraph, comment = SITE_TEMPLATES[site]
    title, *blocks = (
        make_prose((site, page_id, i), 6 + 25 * i) for i in range(2 + page_id % 5)
    )
    parts = {
        "body": "".join(map(paragraph.format, blocks)),
        "comments": "".join(
            comment.format(make_prose((page_id, i), 50)) for i in range(page_id % 4)
        ),
    }
    html = layout.format(
        menu=MENU, title=title, other=make_prose((page_id, "other"), 12), **parts
    )
    return html, "\n\n".join([title, *blocks])


def learn_template(*pages: str):
    return reduce(absorb, map(parse, pages), None)


def test_mismatches_generalize_to_slots_optionals_and_repetitions():
    pages = [
        f"<h1>Books</h1><h2>Author {n}</h2><dl>{'<dt>a<dd>b' * n}</dl>"
        for n in (1, 2, 3)
    ]
    wrapper = learn_template(*pages, pages[0].replace("<dl>", "<p>New!</p><dl>"))
    assert str(wrapper) == (
        "<body><h1>#constant</h1><h2>#slot</h2>(<p>#slot</p>)?"
        "<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl></body>"
    )
    assert str(from_json(to_json(wrapper))) == str(wrapper)


def test_aligned_wrapper_matches_pages_from_both_inputs():
    rng = random.Random(0)
    fragments = "<div> </div> <p> </p> <ul> </ul> <li> <h2> <td> text <br> < <!-- --> <b".split()
    fragments += ["<div class=a>", "<div class=b></div>", "<section></section>"]
    for _ in range(150):
        trees = [parse("".join(rng.choices(fragments, k=25))) for _ in range(6)]
        wrappers = (
            reduce(align, map(wrapper_of, half)) for half in (trees[:3], trees[3:])
        )
        reader = ArticleReader(align(*wrappers))
        assert all(
            isinstance(reader.read(match(reader.wrapper, tree)), str) for tree in trees
        )


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_wrapper_extracts_article_from_every_page(site):
    pages = [page(site, n) for n in range(25)]
    reader = ArticleReader(learn_template(*(html for html, _ in pages[:20])))
    for html, article in pages:
        assert read_article(reader, parse(html)) == article


@pytest.mark.parametrize("naming", NAMING_SCHEMES)
def test_random_templates_have_full_recall_and_few_false_positives(naming):
    exact_matches = []
    for seed in range(500, 530):
        pages = [SiteTemplate(seed, naming).page(n) for n in range(16)]
        reader = ArticleReader(learn_template(*(html for html, _ in pages)))
        for html, article in pages:
            extracted = read_article(reader, parse(html))
            assert set(article.split("\n\n")) <= set(extracted.split("\n\n"))
            exact_matches.append(extracted == article)
    assert sum(exact_matches) >= len(exact_matches) * (
        1 if naming in ("tags", "classes") else 0.9
    )


def test_rotating_notice_is_detected_as_boilerplate_after_merging_wrappers():
    pages = [
        f"<p>{make_prose(n)}<div class=x><p>Offer {n % 3}</div>" for n in range(12)
    ]
    wrappers = learn_template(*pages[:6]), learn_template(*pages[6:])

    def get_boilerplate_flags(wrapper):
        return [slot.is_stock for slot in wrapper.walk() if slot.chars]

    assert (
        get_boilerplate_flags(wrappers[0])
        == get_boilerplate_flags(wrappers[1])
        == [False, False]
    )
    assert get_boilerplate_flags(align(*wrappers)) == [False, True]


def test_handles_host_with_multiple_templates_and_non_article_pages():
    pages = [page(site, n) for n in range(12) for site in SITE_TEMPLATES]
    pages.append(
        ("<div id=story><p>A note without a title.</div>", "A note without a title.")
    )
    pages.append(
        (f"<div class=c1>{MENU}</div><div class=c8>All rights reserved.</div>", "")
    )
    reader = ArticleReader(learn_template(*(html for html, _ in pages)))
    for html, article in pages:
        assert read_article(reader, parse(html)) == article


def test_large_pages_are_learned_and_extracted_without_truncation():
    menus = [
        "".join(f"<nav class=a{n}b{i}>menu</nav>" for i in range(300 * n))
        for n in range(4)
    ]
    pages = [
        f"{menu}<div class=own{n}><p>{make_prose(n)}</div>"
        for n, menu in enumerate(menus)
    ]
    full_reader = ArticleReader(learn_template(*reversed(pages)))
    partial_reader = ArticleReader(learn_template(*pages[:2]))
    assert all(match(full_reader.wrapper, parse(html)) for html in pages)
    assert match(partial_reader.wrapper, parse(pages[-1])) is None
    for reader in (full_reader, partial_reader):
        assert [read_article(reader, parse(html)) for html in pages] == [
            make_prose(n) for n in range(4)
        ]


def make_page_with_notice(
    template_id: int, page_id: int, n_unique_ids: int
) -> tuple[str, str]:
    """Return (HTML, article) for a page with boilerplate detectable only by comparing pages."""
    title, *blocks = (
        make_prose((template_id, page_id, i), 12) for i in range(2 + n_unique_ids)
    )
    body = "".join(
        f"<p id=c{page_id}x{i}>{text}</p>" for i, text in enumerate(blocks[1:])
    )
    html = (
        f"<div class=m{template_id}>{MENU}</div><div class=t{template_id}><h1>{title}</h1>"
        f"<p>{blocks[0]}</p>{body}<div class=x><p>Try our paper for a month.</div></div>"
    )
    return html, "\n\n".join([title, *blocks])


@pytest.mark.parametrize(
    ("session", "partitions"), [("spark", 1), ("spark", 3), ("shuffling", 16)]
)
def test_extraction_is_independent_of_host_size(request, session, partitions):
    hosts = {
        "small": (2, 4, 0),
        "templates": (200, 4, 0),
        "few-ids": (1, 4, 8),
        "ids": (30, 4, 8),
    }
    rows = [
        (
            f"https://{host}.test/{template_id}/{n}",
            *make_page_with_notice(template_id, n, n_unique_ids),
        )
        for host, (n_templates, pages_per_template, n_unique_ids) in hosts.items()
        for template_id in range(n_templates)
        for n in range(pages_per_template)
    ]
    rows += [
        rows[-1],
        ("https://ids.test", None, ""),
        (None, "<p>no address", "no address"),
    ]
    random.Random(partitions).shuffle(rows)
    spark = request.getfixturevalue(session)
    pages_df = frame(
        spark, rows, "url string, html string, article string"
    ).repartition(partitions)
    wrappers_df = learn_wrappers(pages_df)
    extracted_df = extract_text(
        with_conflicting_columns(pages_df, "text", "page", "lane"), wrappers_df
    )
    assert_same_rows(
        extracted_df.select("url", "text"), [(url, article) for url, _, article in rows]
    )
    assert_conflicting_columns_preserved(extracted_df)
    assert sum(row.uses for row in wrappers_df.collect()) == len(rows)


def test_wrapper_is_independent_of_row_order_and_partitioning(spark):
    sites = [SiteTemplate(seed, "nameless") for seed in range(20)]
    rows = [("https://mixed.test", site.page(n)[0]) for site in sites for n in range(6)]
    coalesced_df = frame(spark, rows * 2, "url string, html string").coalesce(1)
    repartitioned_df = frame(
        spark, rows[::-1] * 2, "url string, html string"
    ).repartition(7)
    assert (
        learn_wrappers(coalesced_df).collect()
        == learn_wrappers(repartitioned_df).collect()
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    html, article = page("meaningless", 4)
    assert read_article(
        ArticleReader(learn_template(*[html] * 9)), parse(html)
    ).startswith(article)


@pytest.mark.parametrize(
    ("html", "article"),
    [
        ("<p>a &amp;lt; b&#233;\n\t c<b>d</b><br>e<P>f", "a &lt; bé cd e\n\nf"),
        (
            '<script>"</p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<form><div class=sidebar-left><h1>a</h1><p>b<span hidden>no</span> c</form>",
            "a\n\nb c",
        ),
        ("<nav>menu</nav><div class=ad>buy</div><footer>end</footer>", ""),
        (
            "<div><h1>a</h1><div id=x><p>bb</div><p class=ad>no<div id=y><p>c",
            "a\n\nbb\n\nc",
        ),
        (f"<article><p>a<div><ol>{'<li><div><img></div><p>b' * 2}", "a\n\nb\n\nb"),
        ("just text", "just text"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_falls_back_to_single_page_extraction_without_wrapper(html, article):
    assert read_article(None, parse(html)) == article


@pytest.mark.parametrize("depth", [58, 60, 2_000])
@pytest.mark.parametrize("opening", ["", "<form>", "<div class=sidebar-left>"])
def test_extracts_only_article_from_deeply_nested_page(depth, opening):
    html, article = page("named", 3)
    html = html.replace("</article>", "<p hidden>Not shown.</p></article>", 1)
    assert read_article(None, parse("<div>" * depth + opening + html)) == article


@pytest.mark.parametrize("box", ["nav", "form", "div class=comments", "div hidden"])
def test_removes_deeply_nested_boilerplate(box):
    thread = f"<{box}><div><p>{make_prose('reply')}</p>" * 300
    html = f"{'<div>' * 100}<div class=sidebar-left><article><h1>a</h1><p>{make_prose(1)}</p>{thread}"
    assert read_article(None, parse(html)) == f"a\n\n{make_prose(1)}"


def test_wrapper_with_deeply_nested_containers_can_be_aligned_and_serialized():
    tags = "div nav aside header footer menu dialog form article main".split()
    containers = "".join(f"<{tag}><{tag} hidden>" for tag in tags) * 50
    tree = parse(f"{containers}<h1>a</h1>{containers.replace('main', 'div')}b")
    assert match(from_json(to_json(align(wrapper_of(tree), wrapper_of(tree)))), tree)


def test_learns_wrappers_across_partitions_and_preserves_edge_case_rows(shuffling):
    rows = [
        (f"https://{site}.test/{n}", *page(site, n))
        for site in SITE_TEMPLATES
        for n in range(12)
    ]
    rows += [
        (f"https://meaningless.test/{n}", *page("meaningless", n)) for n in range(100)
    ]
    paragraphs = [make_prose(n, 20) for n in range(5000)]
    rows += [
        (
            "http://long.test",
            "<article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        )
    ]
    rows += [
        (None, "<p>no address", "no address"),
        ("https://named.test", None, ""),
        ("", "", ""),
    ]
    pages_df = frame(
        shuffling, rows, "url string, html string, article string"
    ).repartition(5)
    extracted_df = extract_text(
        with_conflicting_columns(pages_df, "text", "host", "wrapper")
    )
    assert_same_rows(
        extracted_df.select("url", "text"), [(url, article) for url, _, article in rows]
    )
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_text(pages_df.limit(0)).isEmpty()
