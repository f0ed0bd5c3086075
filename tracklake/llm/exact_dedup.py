"""Incremental exact deduplication of a corpus ingested in batches.

Each ingested batch is stored as an immutable :class:`Snapshot`. The digests of an incoming batch
are prefiltered with every snapshot's binary fuse filter. Only the candidates that pass are joined
to that snapshot's bucketed table and compared byte for byte. Texts not found in any snapshot are
grouped by SHA-256 within their own batch.

Texts are equal if they are identical after removing all ASCII whitespace; null is treated as empty.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, regexp_replace, xxhash64

from tracklake.llm import fuse
from tracklake.llm.documents import (
    ASCII_WHITESPACE,
    filter_by_row_keys,
    select_keyed_texts,
)
from tracklake.llm.membership import SHARD_SCHEMA, ShardedFilter, shard_count
from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.scratch import Workspace, materialise
from tracklake.sources import folders

# Rows have equal text if they share a digest and an origin (the first batch to contain the text).
_GROUP_KEY = ["origin", "digest"]


def _entries(docs: DataFrame) -> DataFrame:
    normalised = select_keyed_texts(docs).select(
        "row_key",
        length("text").alias("n_chars"),
        regexp_replace("text", f"[{ASCII_WHITESPACE}]", "").alias("content"),
    )
    return derive(normalised, digest="unhex(sha2(content, 256))")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing metadata requires the catalog."""
    table_name = f"snapshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Snapshot:
    """A batch stored in a folder: its ``members``, new texts in ``buckets``, and a ``filter``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, prior_snapshots: Sequence["Snapshot"] = ()
    ) -> "Snapshot":
        """Write a batch to a new folder. ``prior_snapshots`` must be complete, oldest first."""
        spark = docs.sparkSession
        snapshot = cls(spark, folders.qualify_path(spark, folder))
        _classify(docs, prior_snapshots).write.parquet(f"{snapshot.folder}/members")
        new_digests = (
            snapshot.members()
            .filter(f"origin = {len(prior_snapshots)}")
            .select("digest")
        )
        num_shards = shard_count(spark, new_digests.count())
        filter_keys = new_digests.select(xxhash64("digest")).distinct()
        fuse.build_shards(filter_keys, num_shards).write.parquet(
            f"{snapshot.folder}/filter"
        )

        texts = _entries(docs).select("digest", "content").dropDuplicates(["digest"])
        if prior_snapshots:
            texts = texts.join(new_digests.distinct(), "digest", "left_semi")
        with _temp_table_name(spark) as table_name:
            writer = texts.write.bucketBy(num_shards, "digest").sortBy("digest")
            writer.saveAsTable(table_name, "parquet", path=f"{snapshot.folder}/buckets")
        # Written last as a commit marker: a folder without it is an incomplete snapshot.
        folders.write_lines(spark, f"{snapshot.folder}/shards", [str(num_shards)])
        return snapshot

    def members(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/members")

    def compare(self, entries: DataFrame) -> DataFrame:
        """Return each ``digest`` of ``entries`` found here, with a byte-equality flag, ``same``."""
        marker_lines = folders.read_lines(self.spark, f"{self.folder}/shards")
        if not marker_lines:
            raise ValueError(f"{self.folder} holds no finished snapshot")
        num_shards = int(marker_lines[0])
        filter_table = self.spark.read.schema(SHARD_SCHEMA).parquet(
            f"{self.folder}/filter"
        )
        candidates = ShardedFilter(filter_table, num_shards, fuse.contains).screen(
            derive(entries, probe="xxhash64(digest)"), "probe"
        )
        incoming = candidates.selectExpr(
            "digest", "content AS incoming"
        ).dropDuplicates(["digest"])
        matched = incoming.join(self._buckets(num_shards), "digest")
        return matched.selectExpr("digest", "incoming = content AS same")

    def _buckets(self, num_shards: int) -> DataFrame:
        """Read the stored texts as a bucketed table, so a join on ``digest`` won't shuffle them."""
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} (digest binary, content string) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {num_shards} BUCKETS LOCATION {{path}}",
                path=f"{self.folder}/buckets",
            )
            return self.spark.table(table_name)


def _classify(docs: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return each row's ``row_key``, ``n_chars``, ``digest`` and ``origin``."""
    entries = _entries(docs)
    rows = entries.drop("content")
    if not snapshots:
        return derive(rows, origin="0")
    comparisons = union_by_name(
        derive(snapshot.compare(entries), origin=str(index))
        for index, snapshot in enumerate(snapshots)
    )
    origins = summarise(
        comparisons, ["digest"], origin="min(origin) FILTER (WHERE same)"
    )
    return derive(
        skew_safe_join(rows, origins, ["digest"]),
        origin=f"coalesce(origin, {len(snapshots)})",
    )


def _classify_all_rows(
    docs: DataFrame, snapshots: Sequence[Snapshot] | None, workspace: Workspace
) -> DataFrame:
    """Return the classified rows of all snapshots and the incoming batch."""
    if snapshots is None:
        in_first_batch = xxhash64("doc_id") < 0
        snapshots = [
            Snapshot.write(docs.filter(in_first_batch), workspace.new_folder())
        ]
        docs = docs.filter(~in_first_batch)
    incoming = workspace.store(_classify(docs, snapshots))
    return union_by_name([*(snapshot.members() for snapshot in snapshots), incoming])


def _aggregate_duplicate_groups(members: DataFrame) -> DataFrame:
    """Return each text's ``group_size`` and the row key of the retained document (``keeper``)."""
    return summarise(
        members,
        _GROUP_KEY,
        group_size="count(*)",
        keeper="min(struct(-n_chars, row_key.doc_id IS NULL, row_key)).row_key",
    )


def find_exact_duplicates(
    docs: DataFrame, snapshots: Sequence[Snapshot] | None = None
) -> DataFrame:
    """Return a deduplication result for each row of ``snapshots`` (oldest first) and ``docs``.

    The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. In each
    group, the row with the most code points is kept, with ties broken by smallest id, nulls last.
    ``docs`` is the incoming batch. If ``snapshots`` is omitted, it is split into two batches and
    the first is written as a snapshot.

    Null, empty and blank texts form one group. Duplicate rows each count towards ``group_size`` and
    get the same result. Other columns are ignored, and empty input produces an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        members = _classify_all_rows(docs, snapshots, workspace)
        results = skew_safe_join(
            members, _aggregate_duplicate_groups(members), _GROUP_KEY, "inner"
        ).selectExpr(
            "row_key.doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "row_key = keeper AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
        return materialise(results)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row, with all its columns, per document kept by :func:`find_exact_duplicates`."""
    with Workspace(docs.sparkSession) as workspace:
        retained_keys = _aggregate_duplicate_groups(
            _classify_all_rows(docs, None, workspace)
        ).selectExpr("keeper AS row_key")
        return filter_by_row_keys(docs, materialise(retained_keys))
