"""Learn one wrapper (extraction template) per host and use it to extract article text from pages.

Each task pre-aggregates its input pages by shape (DOM structure), so only partial wrappers are
shuffled and merged, in two stages. Shapes are merged in hash order, so a wrapper covers all of its
host's pages and is independent of input partitioning. Small wrappers are joined to each page. For
a large wrapper, the host's pages are salted into buckets and the wrapper is sent once per bucket.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tarnflow.llm.frames import fold_groups, lookup_join, private_name
from tarnflow.llm.pages.articles import ArticleReader
from tarnflow.llm.pages.markup import Node, parse
from tarnflow.llm.pages.wrappers import (
    Element,
    align,
    infer_wrapper,
    from_json,
    match,
    update_text_stats,
    to_json,
    wrapper_of,
)
from tarnflow.llm.urls import url_host
from tarnflow.llm.words import (
    prefer_small_batches,
    iter_slices,
    text_key,
    sanitize_text,
)
from tarnflow.session import parallelism
from tarnflow.storage import materialize

# Larger wrappers are too expensive to join to every page. Affects the query plan, not the result.
_MAX_JOINED_WRAPPER_BYTES = 64 << 10
_MAX_CACHED_HOSTS = 500
_MAX_CACHED_SHAPES = 1_000
_MERGE_BUCKETS = 64

_ARTICLE_SCHEMA = (
    StructType().add("page", "binary").add("text", "string").add("uses", "long")
)


def absorb(wrapper: Element | None, page: Node) -> Element:
    """Return `wrapper` updated with `page`, generalising it if the page does not match."""
    if wrapper is None:
        return wrapper_of(page)
    if bindings := match(wrapper, page):
        update_text_stats(bindings)
        return wrapper
    return align(wrapper, wrapper_of(page))


def read_article(reader: ArticleReader | None, page: Node) -> str:
    """Extract the article from `page`, inferring or generalising the host's wrapper if needed."""
    if reader and (bindings := match(reader.wrapper, page)):
        return reader.read(bindings)
    wrapper = absorb(reader.wrapper if reader else None, page)
    return ArticleReader(wrapper).read(match(wrapper, page))


def _learn_from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[tuple[str, bytes], Element] = {}

    def flush_wrappers(keys: list[tuple[str, bytes]]) -> pa.RecordBatch:
        hosts, shapes = zip(*keys)
        serialized = [to_json(wrappers.pop(key)) for key in keys]
        return pa.record_batch({"host": hosts, "shape": shapes, "wrapper": serialized})

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = parse(html.as_py())
            shape = infer_wrapper(page)
            key = (
                host,
                hashlib.blake2b(to_json(shape).encode(), digest_size=16).digest(),
            )
            wrappers[key] = absorb(wrappers.pop(key, shape), page)
            if len(wrappers) > _MAX_CACHED_SHAPES:
                lru_keys = list(wrappers)[: _MAX_CACHED_SHAPES // 2]
                yield flush_wrappers(lru_keys)
    if wrappers:
        yield flush_wrappers(list(wrappers))


def _align_pairwise(wrappers: Iterable[Element]) -> Element:
    """Merge wrappers by tree reduction, so each takes part in at most log n alignments."""
    stack: list[Element] = []
    for count, wrapper in enumerate(wrappers, 1):
        stack.append(wrapper)
        while len(stack) > count.bit_count():
            stack[-2:] = [align(*stack[-2:])]
    return reduce(align, stack)


def _merge_partial_wrappers(rows: Iterator[dict]) -> Iterator[dict]:
    first_row = next(rows)
    rows_by_shape = groupby(chain([first_row], rows), lambda row: row["shape"])
    wrapper = _align_pairwise(
        reduce(align, (from_json(row["wrapper"]) for row in group))
        for _, group in rows_by_shape
    )
    yield first_row | {"wrapper": to_json(wrapper), "uses": wrapper.uses}


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Return a materialized table of each `host`, its JSON `wrapper` and page count (`uses`)."""
    wrappers = (
        pages.select(url_host("url").alias("host"), sanitize_text("html").alias("html"))
        .mapInArrow(_learn_from_pages, "host string, shape binary, wrapper string")
        .withColumn("lane", pmod(xxhash64("shape"), lit(_MERGE_BUCKETS)))
        .withColumn("uses", lit(0).cast("long"))
    )
    for keys in (["host", "lane"], ["host"]):
        wrappers = fold_groups(
            wrappers, keys, ["shape"], _merge_partial_wrappers, wrappers.schema
        )
    return materialize(wrappers.drop("shape", "lane"), "wrappers")


def _read_articles(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    reader_cache: dict[str, ArticleReader] = {}

    def get_reader(wrapper: str | None) -> ArticleReader | None:
        if wrapper and wrapper not in reader_cache:
            if len(reader_cache) >= _MAX_CACHED_HOSTS:
                reader_cache.clear()
            reader_cache[wrapper] = ArticleReader(from_json(wrapper))
        return reader_cache.get(wrapper)

    for pages, wrappers in batches:
        for chunk in iter_slices(pages):
            pairs = zip(pages[chunk].to_pylist(), wrappers[chunk].to_pylist())
            texts = [
                read_article(get_reader(wrapper), parse(page))
                for page, wrapper in pairs
            ]
            yield pa.array(texts, pa.string())


def _page_key() -> Column:
    return concat(text_key(url_host("url")), text_key(sanitize_text("html")))


def _read_partition_articles(rows: Iterator[dict]) -> Iterator[dict]:
    """Extract the article of each deduplicated page. The first row must hold the host's wrapper."""
    reader = ArticleReader(from_json(next(rows)["wrapper"]))
    for row in rows:
        text = read_article(reader, parse(row["html"]))
        yield {"page": row["page"], "text": text, "uses": row["uses"]}


def _read_articles_salted(
    pages: DataFrame, wrappers: DataFrame, total_pages: int
) -> DataFrame:
    """Return a materialized table of `page`, `text` and `uses` for the hosts in `wrappers`."""
    bucket_size = max(total_pages / parallelism(pages.sparkSession), 1)
    wrappers = wrappers.withColumn(
        "lanes", greatest(ceil(col("uses") / bucket_size), lit(1))
    )
    keyed_pages = pages.select(
        url_host("url").alias("host"),
        _page_key().alias("page"),
        sanitize_text("html").alias("html"),
    )
    salted = (
        lookup_join(
            keyed_pages,
            wrappers.select("host", "lanes", "uses"),
            "host",
            spread_by="page",
        )
        .groupBy("host", pmod(xxhash64("page"), "lanes").alias("lane"), "page", "html")
        .agg(F.count("*").alias("uses"))
    )
    salt = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    rows = salted.unionByName(
        wrappers.select("host", salt, "wrapper"), allowMissingColumns=True
    )
    wrapper_first = [asc_nulls_first("page")]
    articles = fold_groups(
        rows, ["host", "lane"], wrapper_first, _read_partition_articles, _ARTICLE_SCHEMA
    )
    return materialize(articles, "articles")


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a `text` column with the article extracted from each row's full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. By default, `wrappers` are learned from `pages`. A page is still
    processed in full if its host has no wrapper or the wrapper does not match.

    Null or empty pages, and pages without an article, yield an empty string. Rows whose `url` is
    null or has no host share one wrapper. Duplicate rows get the same text. All rows and columns
    are preserved, except that an existing `text` column is overwritten.
    """
    prefer_small_batches(pages.sparkSession)
    host_col = private_name("host")
    wrapper_col = private_name("wrapper")
    host_wrappers = learn_wrappers(pages) if wrappers is None else wrappers
    is_large = octet_length("wrapper") > _MAX_JOINED_WRAPPER_BYTES
    # Keep an empty placeholder for large wrappers so the join still handles skew for their hosts.
    lookup = host_wrappers.select(
        "host", when(is_large, "").otherwise(col("wrapper")), "uses"
    )
    joined = lookup_join(
        pages.withColumn(host_col, url_host("url")),
        lookup.toDF(host_col, wrapper_col, "uses"),
        host_col,
        spread_by=struct("url", "html"),
        how="left",
        entry_bytes=octet_length(host_col) + octet_length(wrapper_col) + 64,
    )
    extract_udf = arrow_udf(_read_articles, "string")
    n_salted_pages = host_wrappers.filter(is_large).agg(F.sum("uses")).first()[0]
    if n_salted_pages is None:
        return joined.withColumn(
            "text", extract_udf(sanitize_text("html"), wrapper_col)
        ).drop(host_col, wrapper_col)

    page_col, joined_text_col, salted_text_col = map(
        private_name, ("page", "joined_text", "lane_text")
    )
    html = when(col(wrapper_col) == "", "").otherwise(sanitize_text("html"))
    combined = lookup_join(
        joined.withColumns(
            {page_col: _page_key(), joined_text_col: extract_udf(html, wrapper_col)}
        ).drop(wrapper_col),
        _read_articles_salted(
            pages, host_wrappers.filter(is_large), n_salted_pages
        ).toDF(page_col, salted_text_col, "uses"),
        page_col,
        spread_by="url",
        how="left",
        entry_bytes=octet_length(salted_text_col) + 96,
    )
    article = coalesce(salted_text_col, joined_text_col)
    return combined.withColumn("text", article).drop(
        host_col, page_col, joined_text_col, salted_text_col
    )
