"""Main-text extraction from web pages, using a per-host consensus on the content container.

Single-page heuristics are unreliable, for example when the comments are longer than the article.
Pages from the same host share a template, so each page votes for the path of its best container,
and a second pass extracts the text of every page at the consensus paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexishard.llm import flat
from lexishard.llm.frames import unique_column_name, stage
from lexishard.llm.html_page import Page
from lexishard.operators.joins import fits_broadcast

MAX_PATHS_PER_HOST = 4
MIN_VOTE_RATIO = 0.2

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_RESULT_TYPE = "struct<text: string, path: string, by_consensus: boolean>"


def find_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return the consensus ``paths`` per ``host``, sorted by descending votes, then alphabetically.

    A host can have several templates, so other paths with at least ``MIN_VOTE_RATIO`` of the top
    path's votes are also kept. Votes are partially aggregated and ranked within each task first, so
    a large host does not become a hot key.
    """

    @F.arrow_udf("string")
    def best_path_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in flat.iter_text_blocks(batches):
            containers = (Page(html).best_container() for html in block.to_pylist())
            yield pa.array(
                [container and container.path() for container in containers],
                pa.string(),
            )

    votes = pages.filter(_url_host() != "").select(
        _url_host().alias("host"),
        best_path_udf.asNondeterministic()(_valid_html()).alias("path"),
    )
    rank_window = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    return (
        votes.dropna()
        .groupBy("host", "path")
        .count()
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= MAX_PATHS_PER_HOST)
        .withColumn("best", F.first("count").over(rank_window))
        .filter(F.col("count") >= MIN_VOTE_RATIO * F.col("best"))
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "path")))["path"].alias(
                "paths"
            )
        )
    )


def extract_main_text(pages: DataFrame, output_col: str = "extracted") -> DataFrame:
    """Add ``output_col``, a struct of the main ``text``, its source ``path``, and ``by_consensus``.

    ``pages`` must have ``url`` and ``html`` columns. Text is extracted at the host's first consensus
    path that has text on the page, falling back to the path of the page's own best container. All
    containers with that path are included. Menus, page headers, footers, sidebars, notices, ads,
    forms, scripts, styles and user comments are removed, even inside those containers. Character
    references are decoded, and blocks are joined in document order with whitespace collapsed to
    single spaces. The consensus paths are broadcast if they are small enough.

    Null, empty or boilerplate-only ``html`` yields empty text and a null path. A page whose ``url``
    has no host neither votes nor uses consensus paths. Pages are parsed in full, however long or
    malformed. Duplicate rows are preserved and each one votes. Empty input yields empty output.
    Other columns pass through; an existing ``output_col`` column is overwritten.
    """

    @F.arrow_udf(_RESULT_TYPE)
    def extract_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
        )
        for html_batch, paths_batch in batches:
            for chunk in flat.slice_by_size(
                flat.byte_lengths(html_batch), flat.BLOCK_BYTES
            ):
                results = map(
                    _extract_page_text,
                    html_batch[chunk].to_pylist(),
                    paths_batch[chunk].to_pylist(),
                )
                yield pa.array(list(results), result_type)

    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    host_paths = stage(find_consensus_paths(pages)).toDF(host_col, paths_col)
    if fits_broadcast(
        host_paths, F.octet_length(F.concat_ws(" ", host_col, paths_col)) + 64
    ):
        host_paths = F.broadcast(host_paths)
    return (
        pages.join(host_paths, _url_host() == F.col(host_col), "left")
        .withColumn(output_col, extract_text_udf(_valid_html(), paths_col))
        .drop(host_col, paths_col)
    )


def _url_host() -> Column:
    return F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))


def _valid_html() -> Column:
    return F.make_valid_utf8(F.coalesce("html", F.lit("")))


def _extract_page_text(
    html: str, paths: list[str] | None
) -> tuple[str, str | None, bool]:
    page = Page(html)
    for path in paths or ():
        if containers := page.containers_at(path):
            return " ".join(map(page.text_of, containers)), path, True
    if best_container := page.best_container():
        path = best_container.path()
        return " ".join(map(page.text_of, page.containers_at(path))), path, False
    return "", None, False
