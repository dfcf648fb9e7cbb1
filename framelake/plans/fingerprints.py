"""Jobs that compute, import, export and compare 256-bit average hashes."""

from pyspark.sql import DataFrame, SparkSession

from framelake.functions.hashes import hash_similarity, to_hex
from framelake.operators import fingerprints, stored_hashes
from framelake.operators.queries import load_queries
from framelake.sources.library import Library
from framelake.storage.runs import new_run


def fingerprint_images(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Write image hashes to the ``index`` table and list invalid images in ``unusable``."""
    images = Library(spark, library)["images"]
    with new_run(spark, out) as run:
        run.write_alongside("unusable", fingerprints.find_unusable_images(images))
        index = run.write("index", fingerprints.fingerprint_images(images, "image_id"))
    return index.select("image_id", to_hex().alias("hash_hex"))


def compare_images(
    spark: SparkSession,
    library: str,
    out: str | None = None,
    *,
    images: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Compute the hash similarity of each image pair and write the ``similarities`` table.

    Both inputs default to the library's tables, and ``images`` may already be hashed.
    """
    tables = Library(spark, library)
    scored_pairs = fingerprints.compare_images(
        tables["image_pairs"] if pairs is None else pairs,
        tables["images"] if images is None else images,
    )
    similarities = scored_pairs.select("pair_id", "left_id", "right_id", "similarity")
    with new_run(spark, out) as run:
        return run.write("similarities", similarities)


def import_fingerprints(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Split hashes from external archives into the ``accepted`` and ``rejected`` tables."""
    records = Library(spark, library)["stored_hashes"]
    with new_run(spark, out) as run:
        run.write_alongside("rejected", stored_hashes.rejected_records(records))
        accepted = run.write("accepted", stored_hashes.accepted_records(records))
    return accepted.select(
        "hash_id", "asset_id", "encoding", to_hex().alias("hash_hex")
    )


def audit_fingerprints(spark: SparkSession, library: str) -> DataFrame:
    """Flag stored hashes whose raw value has the wrong length or symbols other than 0 and 1."""
    audited = stored_hashes.audit_records(Library(spark, library)["stored_hashes"])
    valid_expr = "reason IS NULL AS valid"
    return audited.selectExpr(
        "hash_id", "encoding", "n_symbols", valid_expr, "reason"
    ).distinct()


def export_fingerprints(
    spark: SparkSession, library: str, out: str | None = None
) -> DataFrame:
    """Write the accepted stored hashes to the ``hashes`` table as packed bytes, text and a grid.

    The output can be re-imported as ``stored_hashes``.
    """
    accepted = stored_hashes.accepted_records(Library(spark, library)["stored_hashes"])
    with new_run(spark, out) as run:
        exported = run.write(
            "hashes", stored_hashes.with_encodings(accepted.drop("encoding"))
        )
    return exported.select("hash_id", "hash_packed", "hash_text", "hash_grid")


def compare_fingerprints(spark: SparkSession, library: str) -> DataFrame:
    """Score every accepted stored hash against each query image."""
    tables = Library(spark, library)
    accepted = stored_hashes.accepted_records(tables["stored_hashes"])
    distances = load_queries(tables["query_images"]).pair(accepted)
    return distances.select(
        "query_id", "hash_id", "distance", hash_similarity().alias("similarity")
    )


def match_fingerprints(spark: SparkSession, library: str) -> DataFrame:
    """Find images whose hash exactly matches one from an external archive."""
    tables = Library(spark, library)
    matches = fingerprints.match_fingerprints(
        fingerprints.fingerprint_images(tables["images"], "image_id"),
        stored_hashes.accepted_records(tables["stored_hashes"]).select(
            "hash_id", "asset_id", "fp"
        ),
    )
    return matches.select("image_id", "hash_id", "asset_id")


def trace_stills(spark: SparkSession, library: str) -> DataFrame:
    """Find images that are video stills, with their source video and timestamp."""
    tables = Library(spark, library)
    return fingerprints.find_still_sources(tables["images"], tables["frames"])


def approx_distinct_pictures(spark: SparkSession, library: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of decoded frame hashes, for index sizing."""
    return fingerprints.estimate_daily_distinct_hashes(
        Library(spark, library)["frames"]
    )


def approx_recurring_pictures(
    spark: SparkSession, library: str, *, one_in: int = 10_000
) -> DataFrame:
    """Find the most frequent frame hashes, such as those of channel idents and black screens."""
    frequent_hashes = fingerprints.find_frequent_hashes(
        Library(spark, library)["frames"], one_in
    )
    return frequent_hashes.select(to_hex().alias("hash_hex"), "n_frames")
