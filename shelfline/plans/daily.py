"""End-to-end daily pipeline, from the three sources to the published tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.curated.tables import CURATED_TABLES, read_curated
from shelfline.plans.extract import Sources, extract
from shelfline.plans.progress import RunLog, Stages
from shelfline.plans.publish import Store, publish
from shelfline.plans.seed import seed_database
from shelfline.plans.transform import transform
from shelfline.sources.snapshots import ALL_SOURCES, count_rows_per_day


@dataclass(frozen=True)
class Lake:
    """Storage locations for raw snapshots, curated tables and their published copies."""

    bronze: str
    silver: str
    store: Store


def build_daily_stages(
    spark: SparkSession, sources: Sources, lake: Lake, run_date: date
) -> Stages:
    """Return the daily stages in order. Each overwrites its own output, so it is safe to rerun."""
    return {
        "extract": lambda: extract(spark, sources, lake.bronze, run_date),
        "transform": lambda: transform(spark, lake.bronze, lake.silver, run_date),
        "publish": lambda: publish(spark, lake.silver, lake.store),
    }


def run_daily(
    log: RunLog, sources: Sources, lake: Lake, run_date: date, resume: bool = True
) -> None:
    """Run extract, transform and publish, or resume an incomplete run for ``run_date``."""
    log.run(run_date, build_daily_stages(log.spark, sources, lake, run_date), resume)


def run_first(
    log: RunLog, sources: Sources, lake: Lake, run_date: date, resume: bool = True
) -> None:
    """Bootstrap an installation: seed the database from the export, then run the daily stages."""

    def seed() -> None:
        seed_database(log.spark, sources.export, sources.database, sources.multi_line)

    log.run(
        run_date,
        {"seed": seed, **build_daily_stages(log.spark, sources, lake, run_date)},
        resume,
    )


def count_stored_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count rows per ingestion date for every bronze source and published table."""
    datasets = {source.name: source.read(spark, lake.bronze) for source in ALL_SOURCES}
    datasets |= {
        table: read_curated(spark, lake.store.root, table) for table in CURATED_TABLES
    }
    return count_rows_per_day(datasets)
