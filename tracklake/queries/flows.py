"""Queries that run the extract, load and build jobs in scratch storage and report the result."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.music import genres_text
from tracklake.models import mart
from tracklake.models.dimension import SURROGATE_KEY
from tracklake.operators.frames import literal_rows, union_by_name, summarise
from tracklake.plans import archive, extract, load, refresh
from tracklake.plans.dictionary import data_dictionary
from tracklake.plans.incremental import DIMENSION_AUDIT_COLUMN
from tracklake.plans.retention import RawArchive
from tracklake.plans.warehouse import DIMENSION, FACT
from tracklake.providers.registry import DEFAULT_PROVIDER
from tracklake.quality.audits import day_summary
from tracklake.queries.dataset import Dataset
from tracklake.records import ARTISTS
from tracklake.scratch import checkpoint, new_folder
from tracklake.sources import deliveries
from tracklake.sources.landing import LandingZone


def _extraction_report(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    api_responses = Dataset(spark, data_dir).responses()
    return extract.extract_to_folder(
        api_responses, provider, new_folder(spark, "landing")
    ).report()


def lastfm_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day on which both Last.fm chart requests succeeded, and report record counts."""
    return _extraction_report(spark, data_dir, "lastfm").drop("unique_tracks")


def deezer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day with at least 50 unique Deezer tracks, and report record counts."""
    return _extraction_report(spark, data_dir, "deezer")


def spotify_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day with captured Spotify responses, and report record counts."""
    return _extraction_report(spark, data_dir, "spotify").drop(
        "unique_tracks", "landed"
    )


def provider_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run extraction for all providers, reporting daily record counts and rejected days."""
    return extract.extract(Dataset(spark, data_dir).responses()).report()


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's validation errors and which delivery is loaded for each day."""
    files = Dataset(spark, data_dir).landing_files()
    return deliveries.audit_deliveries(deliveries.inspect_files(files)).drop(
        "landed_at", "by_entity"
    )


def landing_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the selected deliveries into ordered raw rows."""
    files = Dataset(spark, data_dir).landing_files()
    return deliveries.flatten(files, checkpoint(deliveries.inspect_files(files)))


def landing_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored artist records to JSON by run date and read them back."""
    landing_zone = LandingZone(spark, new_folder(spark, "archive"))
    archive.export(Dataset(spark, data_dir).raw(ARTISTS), ARTISTS, landing_zone)
    return landing_zone.read(ARTISTS).selectExpr(
        "run_date",
        "ordinal",
        "artist_id",
        "artist_name",
        "array_size(genres) AS genre_count",
        f"{genres_text('genres')} AS genres_str",
        "popularity",
        "followers",
        "image_url",
        "source",
        "ingested_at",
    )


def raw_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into the raw tables and return a daily summary."""
    dataset = Dataset(spark, data_dir)
    raw = dataset.scratch_raw_layer()
    load.load_deliveries(raw, dataset.landing_files())
    return day_summary(raw.tables())


def direct_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all providers' responses directly into the raw tables and return a daily summary."""
    dataset = Dataset(spark, data_dir)
    raw = dataset.scratch_raw_layer()
    load.load_responses(raw, dataset.responses())
    return day_summary(raw.tables())


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging and mart layers and list the six models with their sizes."""
    with Dataset(spark, data_dir).scratch_warehouse() as warehouse:
        warehouse.build_staging()
        warehouse.build_marts()
        return checkpoint(warehouse.inventory())


def warehouse_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the latest day and return each artist version with its track metrics."""
    dataset = Dataset(spark, data_dir)
    [(day,)] = (
        union_by_name(dataset.raw_tables().values())
        .selectExpr("max(run_date)")
        .collect()
    )
    day = day or date.today()
    with dataset.scratch_warehouse(last_day=day - timedelta(days=1)) as warehouse:
        warehouse.build_staging()
        warehouse.build_marts()
        refresh.add_day(warehouse, dataset.raw_tables(), day)
    track_metrics = summarise(
        warehouse.table(FACT).read(),
        [SURROGATE_KEY],
        fact_tracks="count(*)",
        peak_plays="max(play_count)",
        day_tracks=f"count_if(run_date = DATE '{day}')",
    )
    versions = warehouse.table(DIMENSION).read().drop(DIMENSION_AUDIT_COLUMN)
    return versions.join(track_metrics, SURROGATE_KEY, "left").fillna(
        0, ["fact_tracks", "day_tracks"]
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and return its data dictionary."""
    with Dataset(spark, data_dir).scratch_warehouse() as warehouse:
        warehouse.build_staging()
        warehouse.build_marts()
        return checkpoint(data_dictionary(warehouse))


def raw_history_archive(
    spark: SparkSession, data_dir: str, keep_days: int = 7
) -> DataFrame:
    """Archive old, superseded raw rows and report where each raw row is stored."""
    raw_archive = RawArchive(
        Dataset(spark, data_dir).scratch_raw_layer(), new_folder(spark, "archive")
    )
    raw_archive.take_in(keep_days)
    return raw_archive.census()


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    provider: str = DEFAULT_PROVIDER,
    day: date | None = None,
) -> DataFrame:
    """Run the pipeline for one provider and day; return the mart, or no rows if it is rejected."""
    dataset = Dataset(spark, data_dir)
    with dataset.scratch_warehouse() as warehouse:
        result = refresh.daily_refresh(warehouse, dataset.responses(), provider, day)
    return literal_rows(spark, [], mart.SCHEMA) if result.mart is None else result.mart


def backfill_all_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every captured day for all providers and return the mart."""
    dataset = Dataset(spark, data_dir)
    with dataset.scratch_warehouse() as warehouse:
        return refresh.backfill(warehouse, dataset.responses()).mart
