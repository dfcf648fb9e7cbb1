"""A media library: a folder with one Parquet table for each entry in ``schemas.TABLE_SCHEMAS``."""

from pyspark.sql import DataFrame, SparkSession

from framelake import schemas
from framelake.session import prepare


class Library:
    """Reads tables using their declared schemas, e.g. ``Library(spark, folder)["frames"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the table's path, which may be a single file or a folder of files."""
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
            self.path(table)
        )
