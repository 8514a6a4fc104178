"""A directory-based source that feeds typed deliveries to the streaming jobs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudmart.paths import Location, SharedPath
from fraudmart.scratch import COMPRESSION


class Inbox:
    """Publishes all files of a delivery atomically with a single directory rename.

    A micro-batch reads everything available, so it never contains a partial delivery. This lets a
    job treat a missing terminal as deleted, or a day as complete. Requires a file system with
    atomic directory renames.
    """

    def __init__(
        self, spark: SparkSession, location: Location, schema: StructType | str
    ):
        self._spark = spark
        self._root = SharedPath(spark, location)
        self._schema = schema
        self._root.make_folder()

    def publish(self, df: DataFrame) -> None:
        """Publish one or more complete deliveries, which must be later than all previous ones."""
        name = f"delivery-{uuid.uuid4().hex}"
        staging_path = self._root / f"_{name}"
        df.write.parquet(str(staging_path), compression=COMPRESSION)
        staging_path.move_to(self._root / name)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._root.pattern, recursiveFileLookup=True)


def filter_on_time(transactions: DataFrame) -> DataFrame:
    """Keep transactions dated on their ``batch_date``. These arrive in order across days."""
    return transactions.filter("CAST(transaction_date AS DATE) = batch_date")
