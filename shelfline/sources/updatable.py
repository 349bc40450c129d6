"""A plain Parquet table that can be safely overwritten with data derived from itself."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.operators.conform import conform_to_schema
from shelfline.operators.ranking import first_per_group
from shelfline.sources import files
from shelfline.sources.replacing import finish_replacement, replace, replace_parquet
from shelfline.sources.tables import rebalance_for_write, read_parquet, write_parquet


@dataclass(frozen=True)
class UpdatableTable:
    """A Parquet table at ``path`` whose updates are fully staged before replacing any data.

    Updates are expected to be idempotent, so the only recovery mechanism is to rerun the failed
    job. Concurrent writers are not supported.

    Set ``fixed_partitions`` if a key never moves to another partition. A merge can then read
    and rewrite only the affected partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    fixed_partitions: bool = False

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not files.exists(self.spark, self.path):
            return conform_to_schema(self.spark.range(0), self.schema).limit(0)
        return read_parquet(self.spark, self.path, self.schema)

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        partition_by = [self.partition_by] if self.partition_by else []
        replace_parquet(df.select(self.schema.names), self.path, *partition_by)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the existing rows and overwrite the table with the result."""
        finish_replacement(self.spark, self.path)
        self.write(transform(self.read()))

    def merge(
        self, updates: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like :meth:`update`, but limited to the partitions that ``updates`` can affect."""
        if not self.fixed_partitions:
            self.update(transform)
            return
        affected_partitions = updates.agg(F.collect_set(self.partition_by)).first()[0]

        def write_affected_partitions(target: str) -> None:
            existing = self.read().filter(
                F.col(self.partition_by).isin(affected_partitions)
            )
            merged = rebalance_for_write(
                transform(existing).select(self.schema.names), self.partition_by
            )
            write_parquet(merged, target, self.partition_by)

        replace(self.spark, self.path, write_affected_partitions, emptied=())

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates`` into the table, matching on ``keys`` with null-safe equality.

        With ``fixed_partitions``, one task rewrites each partition, so size them accordingly.
        """

        def apply_updates(existing: DataFrame) -> DataFrame:
            combined = updates.withColumn("_age", F.lit(0)).unionByName(
                existing.withColumn("_age", F.lit(1))
            )
            if not self.fixed_partitions:
                return first_per_group(combined, keys, ["_age"])
            partitioned = combined.repartition(self.partition_by)
            return first_per_group(partitioned, [self.partition_by, *keys], ["_age"])

        self.merge(updates, apply_updates)
