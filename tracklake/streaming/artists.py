"""The artist dimension, maintained from the stream of raw artist rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tracklake.models import dimension
from tracklake.models.staging import LOAD_COLUMNS, STG_ARTISTS
from tracklake.scratch import Workspace
from tracklake.sources.tables import MergeOnReadTable, SnapshotTable
from tracklake.streaming.base import DailyJournal, StreamJob


class ArtistHistory(StreamJob):
    """Incrementally maintains the SCD Type 2 dimension so that it matches a full rebuild.

    A late-arriving row can split, merge or replace past versions, and the versions alone do not
    record the days on which an artist was seen. The history of each artist in a batch is therefore
    rebuilt from the journal, starting at the batch's earliest date. An on-time batch reads only one
    journal partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._journal = DailyJournal(spark, folder, STG_ARTISTS)
        base_table = SnapshotTable(spark, f"{folder}/dim_artists")
        self.table = MergeOnReadTable(base_table, [dimension.NATURAL_KEY])

    def process(self, batch: DataFrame) -> None:
        with Workspace(self.spark) as workspace:
            staged_df = workspace.store(STG_ARTISTS.candidates(batch))
            self._journal.add(staged_df)
            if not self.table.exists():
                snapshots_df = self._journal.winners(lambda day: True)
                self.table.replace(
                    dimension.build_history(snapshots_df.drop(*LOAD_COLUMNS))
                )
            elif start_date := staged_df.select(F.min("run_date")).first()[0]:
                affected_keys_df = workspace.store(
                    staged_df.select(STG_ARTISTS.key).distinct()
                )
                prior_versions_df = self.table.read().filter(
                    col("valid_from") < start_date
                )
                history_df = dimension.extend_history(
                    prior_versions_df.join(
                        affected_keys_df, STG_ARTISTS.key, "left_semi"
                    ),
                    self._journal.winners(
                        lambda day: day >= start_date, affected_keys_df
                    ).drop(*LOAD_COLUMNS),
                )
                self.table.upsert(history_df)
