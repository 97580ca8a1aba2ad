"""Extract the main content of web pages, locating it by majority vote among the pages of each host."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lower,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    unhex,
)

from slotcast.llm.html_blocks import parse_page
from slotcast.llm.rows import blocks, text_or_empty
from slotcast.operators.lookup import prepare_join_table, lookup_join
from slotcast.storage import checkpoint, checkpoint_with_metric

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#\s]+)"
)


def select_content_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return every content ``path`` of each ``host``, with a ``doubt`` score where lower means more reliable.

    Each page votes for its highest-scoring container. A path is selected if it gets at least ``min_votes`` votes, from
    over half of the host's pages that have text at that path, so a host with several templates gets one path per
    template. Votes are pre-aggregated before the shuffle, so large hosts do not cause skew.
    """
    return (
        _collect_path_votes(_with_host(pages).where("host <> ''"), "host")
        .groupBy("host", "path")
        .agg(count_if("won").alias("votes"), count("*").alias("n_pages"))
        .where((col("votes") >= min_votes) & (2 * col("votes") > col("n_pages")))
        .selectExpr("host", "path", "1 - votes / (n_pages + 1) AS doubt")
    )


def extract_articles(
    pages: DataFrame, winners: DataFrame | None = None, max_paths_per_row: int = 32
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its source ``path``, one row per input row.

    The text consists of all blocks under the host's most reliable content path that is present in the page (ties
    broken by name), joined by single spaces and excluding nested boilerplate such as menus, ads and comments. Any
    nesting depth is supported. ``winners`` can be the output of ``select_content_paths`` on an earlier crawl.

    A page that has none of the paths, or whose url is null or has no host, falls back to its own highest-scoring
    container, taking the first on ties. Null or empty html yields empty text and a null path, as does a page whose
    content path is empty and which otherwise contains only boilerplate. Duplicate rows each vote and are each
    returned. Other columns are ignored.

    For hosts with at most ``max_paths_per_row`` content paths, the paths are attached to each page as an array. For
    hosts with more, they are matched to pages with a join, which gives the same result.
    """
    host_pages = _with_host(pages)
    winners = checkpoint(select_content_paths(pages) if winners is None else winners)
    large_hosts, n_large_hosts = checkpoint_with_metric(
        winners.groupBy("host").count().where(col("count") > max_paths_per_row)
    )
    ranked_paths = sort_array(collect_list(struct("doubt", "path")))["path"].alias(
        "paths"
    )
    with_paths = lookup_join(
        host_pages,
        winners.join(large_hosts, "host", "left_anti")
        .groupBy("host")
        .agg(ranked_paths),
        "host",
    )
    if n_large_hosts:
        page_hash = unhex(sha2("html", 256))
        best_paths = _select_best_paths(
            host_pages.join(
                prepare_join_table(large_hosts), "host", "left_semi"
            ).withColumn("page", page_hash),
            winners,
        )
        with_paths = lookup_join(
            with_paths.withColumn("page", page_hash), best_paths, ["host", "page"]
        )
        with_paths = with_paths.withColumn("paths", coalesce("paths", "best"))
    return with_paths.select("page_id", "url", "html", "paths").mapInArrow(
        _extract_article_batches, "page_id long, url string, text string, path string"
    )


def _select_best_paths(host_pages: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the most reliable matching content path, if any, per ``host`` and ``page`` as a one-element array."""
    containers = checkpoint(_collect_path_votes(host_pages, "host", "page").drop("won"))
    matched = lookup_join(containers, winners, ["host", "path"]).dropna(subset="doubt")
    return matched.groupBy("host", "page").agg(
        array(F.min(struct("doubt", "path"))["path"]).alias("best")
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    html = text_or_empty("html").cast("binary")
    return pages.select(
        col("page_id").cast("long"), "url", host.alias("host"), html.alias("html")
    )


def _collect_path_votes(host_pages: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per page and container, with ``key_cols``, ``path`` and whether it ``won`` the page's vote."""
    schema = f"{host_pages.select(*key_cols).schema.toDDL()}, path string, won boolean"
    return host_pages.select(*key_cols, "html").mapInArrow(
        _compute_vote_batches, schema
    )


def _compute_vote_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "html"):
        votes = []
        for row, html in enumerate(batch["html"].to_pylist()):
            ranking = parse_page(html.decode(errors="replace")).scores().most_common()
            votes += [
                (row, path, rank == 0 and score > 0)
                for rank, (path, score) in enumerate(ranking)
            ]
        if votes:
            rows, paths, won = map(pa.array, zip(*votes))
            yield batch.drop_columns("html").take(rows).append_column(
                "path", paths
            ).append_column("won", won)


def _extract_article_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "html"):
        texts, paths = zip(
            *map(
                _extract_article, batch["html"].to_pylist(), batch["paths"].to_pylist()
            )
        )
        articles = batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        yield articles.append_column("path", pa.array(paths, pa.string()))


def _extract_article(html: bytes, winners: list[str] | None) -> tuple[str, str | None]:
    page, winners = parse_page(html.decode(errors="replace")), winners or []
    scores = page.scores()
    fallback_paths = [path for path, score in scores.most_common(1) if score > 0]
    if not page.containers.keys().isdisjoint(winners):
        fallback_paths = [
            path for path in fallback_paths if page.containers[path].credit == 1
        ]
    path = next((path for path in [*winners, *fallback_paths] if path in scores), None)
    return " ".join(page.texts(path)) if path else "", path
