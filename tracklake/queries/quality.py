"""Queries that run data quality checks on the models and audit the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.models import dimension, fact, mart
from tracklake.models.staging import (
    STAGING_MODELS,
    STG_ARTISTS,
    STG_AUDIO_FEATURES,
    STG_TRACKS,
)
from tracklake.operators.frames import collect_distinct_periods
from tracklake.plans.archive import quarantine
from tracklake.plans.warehouse import DIMENSION, FACT, MART
from tracklake.quality import audits, rules, side_effects
from tracklake.quality.suite import RULES, STAGING_RULES
from tracklake.queries.dataset import Dataset
from tracklake.scratch import checkpoint, materialise, new_folder
from tracklake.session import run_in_parallel
from tracklake.sources import deliveries
from tracklake.sources.tables import PartitionedSnapshotTable


def _staged(dataset: Dataset) -> dict[str, DataFrame]:
    return {model.name: dataset.latest(model) for model in STAGING_MODELS}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the models and report the failures for each standard data quality rule."""
    staging_views = _staged(Dataset(spark, data_dir))
    models = run_in_parallel(
        spark, lambda name: materialise(staging_views[name]), staging_views
    )
    models[DIMENSION] = dimension.build_snapshot(models[STG_ARTISTS.name])
    models[FACT] = PartitionedSnapshotTable(spark, new_folder(spark, FACT)).replace(
        fact.build(
            models[STG_TRACKS.name], models[STG_AUDIO_FEATURES.name], models[DIMENSION]
        )
    )
    models[MART] = mart.build(models[FACT])
    return rules.report(models, RULES)


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that violate a rule, with the offending value."""
    row_keys = {model.name: model.key for model in STAGING_MODELS}
    return rules.find_violations(
        _staged(Dataset(spark, data_dir)), STAGING_RULES, row_keys
    )


def orphan_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist names that appear on tracks but are missing from the artist dimension."""
    dataset = Dataset(spark, data_dir)
    tracks_df = dataset.latest(STG_TRACKS.only("artist_name_key"))
    return audits.orphan_artists(tracks_df, dataset.candidates(STG_ARTISTS.only()))


def artist_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks per provider that join to an artist and to audio features."""
    dataset = Dataset(spark, data_dir)
    return audits.join_coverage(
        dataset.latest(STG_TRACKS.only("artist_name_key", "artist_id", "source")),
        dataset.latest(STG_ARTISTS.only("artist_id_raw")),
        dataset.latest(STG_AUDIO_FEATURES.only()),
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load status (missing, incomplete or complete) and late-arriving volume per calendar day."""
    return audits.load_calendar(Dataset(spark, data_dir).raw_tables())


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a provider's record count was zero, dropped or spiked relative to the prior week."""
    return audits.volume_anomalies(Dataset(spark, data_dir).raw_tables())


def shadowed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks where a late load or reload of an older run date overrides a newer record."""
    candidates_df = Dataset(spark, data_dir).candidates(STG_TRACKS.only("play_count"))
    return side_effects.find_shadowed_tracks(candidates_df)


def artist_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name collisions where the dimension merges artists that a provider treats as distinct."""
    candidates_df = Dataset(spark, data_dir).candidates(
        STG_ARTISTS.only("artist_id_raw", "source")
    )
    return side_effects.find_artist_name_collisions(candidates_df)


def artist_version_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new artist versions by day and cause: a real change or another record with the same name."""
    return side_effects.count_versions_by_cause(
        Dataset(spark, data_dir).artist_history()
    )


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ids that loading the selected deliveries would add, retain or remove per run date."""
    dataset = Dataset(spark, data_dir)
    file_stats_df = checkpoint(deliveries.inspect_files(dataset.landing_files()))
    run_dates = collect_distinct_periods(
        deliveries.audit_deliveries(file_stats_df).filter("chosen")
    )
    incoming_df = deliveries.flatten(dataset.landing_files(), file_stats_df)
    return audits.replacement_impact(dataset.raw_tables(), incoming_df, run_dates)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag of each source's staged records and how many are over a week old."""
    dataset = Dataset(spark, data_dir)
    staged_by_entity = {
        model.entity: dataset.latest(model.only("source")) for model in STAGING_MODELS
    }
    return audits.freshness(staged_by_entity)


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid raw rows to a quarantine table and list them with the reason for each."""
    dataset = Dataset(spark, data_dir)
    quarantined_df = quarantine(
        dataset.raw_tables(), dataset.scratch_table("quarantine")
    )
    return quarantined_df.select("entity", "run_date", "ordinal", "reason", "bad_keys")


def raw_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each run date and classify their records as redundant or conflicting."""
    return audits.duplicate_keys(Dataset(spark, data_dir).raw_tables())


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types in each provider's raw records, and when each was seen."""
    return audits.schema_drift(Dataset(spark, data_dir).raw_tables())
