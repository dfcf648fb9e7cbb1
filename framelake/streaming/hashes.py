"""Streaming jobs that maintain tables of image hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import schemas
from framelake.functions.hashes import average_hash, to_hex
from framelake.functions.images import image_error
from framelake.operators.fingerprints import fingerprint_images
from framelake.operators.ordered import first_per_key, latest_per_key
from framelake.operators.stored_hashes import accepted_records, rejected_records
from framelake.storage.runs import OpenRun, new_run
from framelake.storage.versions import list_committed_versions
from framelake.streaming.job import StreamJob
from framelake.streaming.repeats import deduplicate_stream

_ASSET_SCHEMA = "asset_id bigint, stored_at timestamp, hash_id bigint, fp array<bigint>, n_versions bigint"
_INDEX_ENTRY_SCHEMA = (
    "image_id bigint, fp array<bigint>, changed_at timestamp, change_id bigint"
)


class AssetHashes(StreamJob):
    """Maintains the latest valid hash and a version count for each external asset."""

    def __init__(self, spark: SparkSession, out: str | None):
        super().__init__(spark, out)
        self._current = self.keyed_table("current", _ASSET_SCHEMA, "asset_id")
        rejected_schema = f"{schemas.TABLE_SCHEMAS['stored_hashes']}, reason string"
        self.rejected = self.appended_table("rejected", rejected_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, ["hash_id"])

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        records = run.write("records", batch)
        self.rejected.append(run, rejected_records(records))
        updates = (
            accepted_records(records)
            .drop("encoding")
            .withColumn("n_versions", F.expr("1L"))
        )
        self._current.merge(run, updates, self._newest)

    @staticmethod
    def _newest(entries: DataFrame) -> DataFrame:
        return latest_per_key(
            entries, "asset_id", ["stored_at", "hash_id"], "n_versions"
        )

    def result(self) -> DataFrame:
        current = self._current.read()
        return current.select(
            "asset_id", "hash_id", to_hex().alias("hash_hex"), "n_versions"
        )


class FingerprintIndex(StreamJob):
    """Maintains the hash of every library image from a change feed of puts and deletes.

    The index is bootstrapped from ``images`` and keeps the latest change per image. A delete is
    stored as a tombstone (a row with a null hash), so a late-arriving older put cannot undo it.
    """

    initial_runs = 1

    def __init__(self, spark: SparkSession, out: str | None, images: DataFrame):
        super().__init__(spark, out)
        self._index = self.keyed_table("index", _INDEX_ENTRY_SCHEMA, "image_id")
        rejected_schema = f"{schemas.TABLE_SCHEMAS['image_changes']}, reason string"
        self.rejected = self.appended_table("changes/verdict=rejected", rejected_schema)
        if not list_committed_versions(self.batches):
            with new_run(spark, self.batches) as run:
                self._index.upsert(run, fingerprint_images(images, "image_id"))

    def transform(self, stream: DataFrame) -> DataFrame:
        is_put, is_delete = (
            F.col("change_kind").eqNullSafe(kind) for kind in ("put", "delete")
        )
        reason = F.when(is_put, image_error()).when(~is_delete, "unknown_kind")
        is_valid = F.isnull("reason")
        return deduplicate_stream(
            stream.withColumn("reason", reason),
            ["change_id"],
            fp=F.when(is_put, average_hash()),
            image=F.when(~is_valid, F.col("image")),
            verdict=F.when(is_valid, "accepted").otherwise("rejected"),
        )

    def apply(self, batch: DataFrame, run: OpenRun) -> None:
        changes = run.write("changes", batch, partition_by="verdict").filter(
            "reason IS NULL"
        )
        updates = changes.select("image_id", "fp", "changed_at", "change_id")
        self._index.merge(run, updates, self._newest)

    @staticmethod
    def _newest(entries: DataFrame) -> DataFrame:
        return first_per_key(
            entries, ["image_id"], [F.desc("changed_at"), F.desc("change_id")]
        )

    def result(self) -> DataFrame:
        entries = self._index.read().filter("fp IS NOT NULL")
        return entries.select("image_id", to_hex().alias("hash_hex"), "change_id")
