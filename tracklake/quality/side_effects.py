"""Audits of the side effects of deduplicating by load time and keying artists by name."""

from pyspark.sql import DataFrame

from tracklake.models.dimension import NATURAL_KEY
from tracklake.models.staging import RECENCY_KEY
from tracklake.operators.frames import derive, summarise
from tracklake.operators.ranking import over


def find_shadowed_tracks(track_candidates: DataFrame) -> DataFrame:
    """Find tracks where a late-arriving record supersedes one with a newer run date in staging."""
    record_expr = "struct(run_date, play_count)"
    latest_records = summarise(
        track_candidates,
        ["track_id"],
        staged=f"max_by({record_expr}, {RECENCY_KEY})",
        hidden=f"max_by({record_expr}, struct(run_date, {RECENCY_KEY}))",
    )
    return latest_records.filter("staged.run_date < hidden.run_date").selectExpr(
        "track_id",
        "staged.run_date AS staged_date",
        "staged.play_count AS staged_plays",
        "hidden.run_date AS hidden_date",
        "hidden.play_count AS hidden_plays",
    )


def find_artist_name_collisions(artist_candidates: DataFrame) -> DataFrame:
    """Find names with multiple ids for the same provider and day, which the dimension merges."""
    daily_id_counts = summarise(
        artist_candidates.filter("artist_id_raw != ''"),
        ["artist_name_key", "source", "run_date"],
        ids="count(DISTINCT artist_id_raw)",
    )
    return summarise(
        daily_id_counts.filter("ids > 1"),
        ["artist_name_key", "source"],
        most_ids="max(ids)",
        days_shared="count(*)",
        last_run_date="max(run_date)",
    )


def count_versions_by_cause(artists: DataFrame) -> DataFrame:
    """Count new dimension versions per day and ``cause``.

    A version caused by a different source or id does not mean the artist changed, only that
    deduplication selected another record with the same name that day.
    """
    attributes_expr = (
        "struct(source, artist_id_raw, coalesce(genres_str, '') AS genres)"
    )
    versions = derive(
        artists,
        previous=f"lag({attributes_expr}) {over([NATURAL_KEY], ['valid_from'])}",
    )
    cause_expr = """
        CASE
            WHEN previous IS NULL THEN 'new_artist'
            WHEN source IS DISTINCT FROM previous.source THEN 'other_source'
            WHEN artist_id_raw IS DISTINCT FROM previous.artist_id_raw THEN 'other_id'
            WHEN coalesce(genres_str, '') != previous.genres THEN 'genres'
            ELSE 'audience'
        END
    """
    return summarise(
        derive(versions, cause=cause_expr), ["valid_from", "cause"], versions="count(*)"
    )
