"""Extract the main text of web pages, using per-host voting to select the content container.

A single page can be misleading, for example when its comments are longer than its article. Pages
from the same host share a layout, however, and most of them identify the correct container.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lower,
    make_valid_utf8,
    map_from_entries,
    regexp_extract,
    struct,
)

from fraudmart.llm.batches import apply_to_texts
from fraudmart.llm.expressions import null_to_empty, unique_column_name
from fraudmart.llm.html_pages import Page
from fraudmart.operators.joins import skew_join
from fraudmart.scratch import materialize

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:]*)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host, or an empty string if the URL is null or has no host."""
    return lower(regexp_extract(null_to_empty(url), _HOST_PATTERN, 1))


def select_content_paths(
    pages: DataFrame, min_pages: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return, for each ``host``, a ``votes`` map from qualifying container path to vote count.

    Each page that contains prose votes for both the exact and the generalized path of its best
    container. A path needs at least ``min_pages`` votes and ``min_share`` of the host's voting
    pages, so a host has at most 2 / ``min_share`` paths, which is enough for a few layouts.
    """
    host_pages_df = pages.select(extract_host("url").alias("host"), "html").filter(
        "host <> ''"
    )
    path_counts_df = materialize(
        host_pages_df.select(
            "host",
            explode(apply_to_texts(_find_best_paths, "html", "array<string>")).alias(
                "path"
            ),
        )
        .groupBy("host", "path")
        .agg(count("*").alias("pages"))
    )
    host_totals_df = path_counts_df.groupBy("host").agg(
        (F.sum("pages") / 2).alias("voters")
    )
    return (
        skew_join(
            path_counts_df.filter(col("pages") >= min_pages), host_totals_df, "host"
        )
        .filter(col("pages") >= min_share * col("voters"))
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("path", "pages"))).alias("votes"))
    )


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with the extracted article ``text``.

    Boilerplate is removed: menus, headers, footers, sidebars, notices, ads, forms, scripts and
    reader comments. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with a newline. Pass ``content_paths`` to reuse the output of
    ``select_content_paths`` from an earlier crawl.

    A page with a null ``url``, or with none of its host's paths, falls back to its own best
    container, taking the first on a tie. Null or empty HTML gives an empty string, and long pages
    are not truncated. Duplicate rows and other columns are preserved, but an existing ``text``
    column is overwritten.
    """
    content_paths = (
        materialize(select_content_paths(pages))
        if content_paths is None
        else content_paths
    )
    host_col = unique_column_name(pages, "host")
    votes_col = unique_column_name(pages, "votes")
    joined_df = skew_join(
        pages.withColumn(host_col, extract_host("url")),
        content_paths.toDF(host_col, votes_col),
        host_col,
        "left",
    )
    extract_udf = arrow_udf(_extract_main_texts, "string")
    html = make_valid_utf8(null_to_empty("html"))
    return joined_df.withColumn("text", extract_udf(html, votes_col)).drop(
        "html", host_col, votes_col
    )


def _parse_pages(pages: pa.Array) -> Iterator[Page]:
    return (Page(html.as_py()) for html in pages)


def _find_best_paths(pages: pa.Array) -> pa.Array:
    containers = (page.best_container() for page in _parse_pages(pages))
    return pa.array(
        [element.paths() if element else () for element in containers],
        pa.list_(pa.string()),
    )


def _extract_main_texts(pages: pa.Array, votes: pa.Array) -> pa.Array:
    texts = (
        page.main_text(dict(host_votes.as_py() or ()))
        for page, host_votes in zip(_parse_pages(pages), votes)
    )
    return pa.array(texts, pa.string())
