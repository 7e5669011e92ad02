"""Main text extraction from web pages using per-host consensus on the content container.

On a single page, a long notice or comment can outscore a short article, but a host's pages share a few templates.
Each page first scores its containers and votes for the DOM path of the best one (tags and classes, without serial
numbers). Votes are aggregated per host, and a second pass extracts text from the top-ranked path present in each page.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from tabwright.llm.frames import (
    spread,
    make_text_udf,
    sanitize_text,
    unique_column_name,
    url_host,
    expand_struct,
)
from tabwright.llm.kernels.html import Page
from tabwright.operators.lookup import LookupTable


def rank_host_paths(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    paths_per_host: int = 3,
    min_votes: int = 2,
) -> DataFrame:
    """Return the top ``paths`` per ``host``, ordered by descending votes, then path. Reusable for later crawls.

    Votes are deduplicated by main text, so duplicate pages and site-wide notices cannot inflate the count. Pages
    without a host or without prose are excluded.
    """
    vote = make_text_udf(_extract_path_votes, "path string, digest binary")(
        sanitize_text(html_col)
    )
    votes_df = (
        spread(pages)
        .select(url_host(url_col).alias("host"), vote.alias("ballot"))
        .select("host", "ballot.*")
    )
    counts_df = (
        votes_df.filter("host != '' and path is not null")
        .distinct()
        .groupBy("host", "path")
        .count()
    )
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("count"), "path"))
    ranked_df = counts_df.filter(col("count") >= min_votes).withColumn("place", rank)
    sorted_paths = sort_array(collect_list(struct("place", "path")))["path"]
    return (
        ranked_df.filter(col("place") <= paths_per_host)
        .groupBy("host")
        .agg(sorted_paths.alias("paths"))
    )


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    paths: DataFrame | None = None,
) -> DataFrame:
    """Add each page's main ``text``, its DOM ``path``, and whether that path was chosen ``by_consensus``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    ``paths`` is the output of :func:`rank_host_paths` and is computed from ``pages`` by default.

    A page with a null URL or none of its host's paths falls back to its own best container. Null or empty HTML, or a
    page without an article, produces an empty string. Pages are never truncated, malformed markup is tolerated, and
    duplicate rows are preserved. Existing columns with the output names are overwritten. The input may be empty.
    """
    host_paths_df = (
        rank_host_paths(pages, url_col, html_col) if paths is None else paths
    )
    keyed_df = spread(pages).select(
        url_host(url_col).alias("host"), struct("*").alias("page")
    )
    keyed_df = keyed_df.withColumn(
        "address", xxhash64(col("page")[url_col], col("page")[html_col])
    )
    joined_df = LookupTable.build(
        host_paths_df.select("host", "paths"), ["host"]
    ).attach(keyed_df, spread_by=["address"])
    paths_col = unique_column_name(pages, "paths")
    extract_udf = make_text_udf(
        _extract_text_batch, "text string, path string, by_consensus boolean"
    )
    with_paths_df = joined_df.select("page.*", col("paths").alias(paths_col))
    return expand_struct(
        with_paths_df, extract_udf(sanitize_text(html_col), paths_col)
    ).drop(paths_col)


def _extract_path_votes(htmls: pa.Array) -> pa.Array:
    def get_vote(page: Page) -> tuple[str | None, bytes | None]:
        path = page.best_path()
        return path, path and xxh64_digest(page.text_at(path).encode())

    votes = [get_vote(Page(html)) for html in htmls.to_pylist()]
    return pa.array(votes, pa.struct({"path": pa.string(), "digest": pa.binary()}))


def _extract_text_batch(htmls: pa.Array, winners: pa.Array) -> pa.Array:
    def extract_text(page: Page, paths: list[str]) -> tuple[str, str | None, bool]:
        for path in paths:
            if (text := page.text_at(path)) is not None:
                return text, path, True
        path = page.best_path()
        return page.text_at(path) if path else "", path, False

    results = [
        extract_text(Page(html), paths or [])
        for html, paths in zip(htmls.to_pylist(), winners.to_pylist())
    ]
    return pa.array(
        results,
        pa.struct(
            {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
        ),
    )
