"""Update stored tables incrementally from new rows, without rereading raw history.

Each step is atomic and idempotent.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tracklake.models import dimension, fact
from tracklake.models.staging import (
    STAGING_MODELS,
    STG_ARTISTS,
    STG_AUDIO_FEATURES,
    STG_TRACKS,
)
from tracklake.operators.frames import derive, union_by_name
from tracklake.operators.joins import skew_safe_join
from tracklake.plans.latest import LatestRecords
from tracklake.records import ARTISTS, Entity
from tracklake.scratch import materialise
from tracklake.session import run_in_parallel
from tracklake.sources import deliveries
from tracklake.sources.tables import (
    PartitionedSnapshotTable,
    MergeOnReadTable,
    SnapshotTable,
)

DIMENSION_AUDIT_COLUMN = "updated_at"
FACT_AUDIT_COLUMN = "created_at"


def with_audit_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Add an audit column that records when the rows were computed."""
    return df.withColumn(column, current_timestamp())


def dimension_table(spark: SparkSession, folder: str) -> PartitionedSnapshotTable:
    """Return the artist dimension table, partitioned by ``valid_to``."""
    return PartitionedSnapshotTable(spark, folder, "valid_to")


def merge_artists(
    table: PartitionedSnapshotTable,
    snapshot: DataFrame,
    day: date | None = None,
    label: str = "merge",
) -> DataFrame:
    """Merge a snapshot into the artist dimension, creating the table if it does not exist.

    Only current versions and those closed within the snapshot's range of change dates are read and
    rewritten. For a single-day snapshot, pass ``day`` to skip the scan that finds the first change
    date.
    """
    incoming = with_audit_timestamp(snapshot, DIMENSION_AUDIT_COLUMN)
    if not table.exists():
        return table.replace(incoming, label)
    start_date = day or dimension.first_change_date(
        table.read(lambda valid_to: valid_to is None), incoming
    )

    def is_affected(valid_to: date | None) -> bool:
        return valid_to is None or start_date <= valid_to <= (day or date.max)

    return table.replace(
        dimension.merge(table.read(is_affected), incoming), label, is_affected
    )


def merge_deliveries(table: PartitionedSnapshotTable, files: DataFrame) -> None:
    """Merge the artists from each loadable delivery, in order of delivery completion.

    The table's commit labels track applied deliveries, so a rerun processes only the remaining ones
    and any that have gained files since.
    """
    loadable = deliveries.audit_deliveries(deliveries.inspect_files(files)).filter(
        "loadable"
    )
    applied_labels = table.labels()
    records = derive(
        deliveries.elements(files.filter(col("entity") == ARTISTS.name)),
        loaded_at="cast(NULL AS timestamp_ntz)",
        ordinal="array(file_id, position)",
    )
    delivery_summaries = loadable.select(
        "landed_at", *deliveries.DELIVERY_KEY, "files"
    ).collect()
    for _, day, delivery_number, file_count in sorted(delivery_summaries):
        label = f"delivery-{day}-{delivery_number}-of-{file_count}-files"
        if label not in applied_labels:
            delivery_df = records.filter(
                (col("run_date") == day) & (col("delivery") == delivery_number)
            )
            merge_artists(
                table,
                dimension.build_snapshot(STG_ARTISTS.latest(delivery_df)),
                day,
                label,
            )


class IncrementalFact:
    """A fact table that matches a full rebuild while recomputing only the affected tracks."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = MergeOnReadTable(
            SnapshotTable(spark, f"{folder}/fct_audio_features"), ["track_id"]
        )
        self._staged = {
            model: LatestRecords(SnapshotTable(spark, f"{folder}/{model.name}"), model)
            for model in STAGING_MODELS
        }

    def merge(self, raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
        """Merge new raw rows and return the fact table. If interrupted, retry the same rows."""
        upserted_keys = run_in_parallel(
            self._spark,
            lambda model: self._staged[model].merge(raw_tables[model.entity]),
            STAGING_MODELS,
        )
        tracks = self._staged[STG_TRACKS].read()
        features = self._staged[STG_AUDIO_FEATURES].read()
        artists = self._staged[STG_ARTISTS].read()
        if self._table.exists():
            artist_tracks = skew_safe_join(
                tracks, upserted_keys[STG_ARTISTS], [STG_ARTISTS.key], "left_semi"
            )
            track_id_dfs = [
                upserted_keys[STG_TRACKS],
                upserted_keys[STG_AUDIO_FEATURES],
                artist_tracks.select("track_id"),
            ]
            # Materialise so Spark knows when the ID set is small and can avoid a full-table shuffle.
            affected_ids = materialise(union_by_name(track_id_dfs))
            tracks = materialise(tracks.join(affected_ids, "track_id", "left_semi"))
            features = features.join(affected_ids, "track_id", "left_semi")
            artist_keys = tracks.select(STG_ARTISTS.key).distinct()
            artists = artists.join(artist_keys, STG_ARTISTS.key, "left_semi")
        fact_df = fact.build(tracks, features, dimension.build_snapshot(artists))
        self._table.upsert(with_audit_timestamp(fact_df, FACT_AUDIT_COLUMN))
        return self.read()

    def read(self) -> DataFrame:
        return self._table.read().drop(FACT_AUDIT_COLUMN)
