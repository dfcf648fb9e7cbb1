"""Extract the main text of web pages using per-host voting on content paths.

A single page is unreliable: its comments may be longer than its article. Instead, each page votes
for the path of its best container, and its text is extracted from the host's highest-voted path
that exists in the page.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.llm.batches import apply_batched_udf, sanitize_text
from framelake.llm.page_outline import Outline
from framelake.operators.joins import skew_lookup_join, bloom_prefilter
from framelake.storage.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"

# Require at least two votes so that a single page cannot override another page's path.
_MIN_VOTES = 2


def extract_host(url_col: str) -> Column:
    """Return the URL's lowercase host, or an empty string if it has none."""
    return F.coalesce(F.regexp_extract(F.lower(url_col), _HOST_PATTERN, 1), F.lit(""))


def learn_host_paths(pages: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    """Return ``host``, ``path`` and ``n_votes`` for each path with at least ``min_votes`` votes.

    A host may use any number of templates. Pages without a host or without prose do not vote.
    """
    return _count_votes(_candidate_paths(pages), min_votes)


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the article of each page (``page_id``, ``url``, ``html``) as single-line ``text``.

    ``paths`` may be precomputed with ``learn_host_paths``. Ties are broken by the lowest path hash.
    A page with no host, or with none of its host's paths, falls back to its own best container.
    Character references are decoded, and whitespace is collapsed to single spaces.

    Returns one row per input row with ``page_id``, ``url``, ``text`` and ``n_chars``. Other columns
    are ignored, and each duplicate row counts as a vote. Pages with null HTML or no prose produce
    empty text.
    """
    page_paths = materialize(_candidate_paths(pages))
    paths = _count_votes(page_paths, _MIN_VOTES) if paths is None else paths
    overrides = materialize(_find_path_overrides(page_paths, paths))

    # Pages are large, so shuffle only those that need to be joined to a path override.
    keyed_pages = pages.select("page_id", "url", "html", _page_digest())
    default_pages = bloom_prefilter(keyed_pages, overrides, ["digest"], "left_anti")
    override_pages = skew_lookup_join(
        bloom_prefilter(keyed_pages, overrides, ["digest"]),
        overrides,
        "digest",
        "n_pages",
        "left",
    )
    text = apply_batched_udf(_main_texts, "string", sanitize_text("html"), "path")
    extracted = override_pages.unionByName(
        default_pages, allowMissingColumns=True
    ).withColumn("text", text)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _page_digest() -> Column:
    """Hash the host and content into a page key, since ids may be null or duplicated."""
    return F.unhex(F.sha2(F.concat_ws("/", extract_host("url"), "html"), 256)).alias(
        "digest"
    )


def _candidate_paths(pages: DataFrame) -> DataFrame:
    """Return the ``best`` path, all ``paths`` and ``n_pages`` for each distinct page of a host."""
    path_info = apply_batched_udf(
        _read_paths, "struct<best: bigint, paths: array<bigint>>", sanitize_text("html")
    )
    pages_with_host = pages.select(
        "url", "html", extract_host("url").alias("host")
    ).filter("host != ''")
    parsed = pages_with_host.select(_page_digest(), "host", path_info.alias("ballot"))
    grouped = parsed.groupBy("digest", "host", "ballot.best", "ballot.paths")
    return grouped.agg(F.count("*").alias("n_pages"))


def _count_votes(page_paths: DataFrame, min_votes: int) -> DataFrame:
    grouped = page_paths.filter("best IS NOT NULL").groupBy(
        "host", F.col("best").alias("path")
    )
    return grouped.agg(F.sum("n_pages").alias("n_votes")).filter(
        F.col("n_votes") >= min_votes
    )


def _find_path_overrides(page_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the distinct pages whose highest-voted ``path`` differs from their own best path."""
    join_key = F.struct("host", "path").alias("key")
    candidates = page_paths.withColumn("path", F.explode("paths"))
    candidates = candidates.select(join_key, "digest", "best", "n_pages")
    votes = (
        candidates.groupBy("key")
        .count()
        .join(paths.select(join_key, "n_votes"), "key", "left")
    )
    with_votes = skew_lookup_join(
        candidates, materialize(votes), "key", "count"
    ).filter("n_votes IS NOT NULL")
    top_path = F.min(F.struct(-F.col("n_votes"), "key.path"))["path"].alias("path")
    selected_paths = with_votes.groupBy("digest", "best", "n_pages").agg(top_path)
    return selected_paths.filter("NOT path <=> best").drop("best")


def _read_paths(htmls: pa.Array) -> pa.Array:
    outlines = map(Outline, htmls.to_pylist())
    result_type = pa.struct({"best": pa.int64(), "paths": pa.list_(pa.int64())})
    return pa.array(
        [(outline.best_path(), outline.paths()) for outline in outlines], result_type
    )


def _main_texts(htmls: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_main_text, htmls.to_pylist(), paths.to_pylist())), pa.string()
    )


def _main_text(html: str, path: int | None) -> str:
    outline = Outline(html)
    return outline.text_at(outline.best_path() if path is None else path) or ""
