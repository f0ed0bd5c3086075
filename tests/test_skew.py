"""Test that jobs keep all rows and use AQE skew joins when one key has a third of the synthetic rows."""

from tests.support import (
    deezer_items,
    final_plan,
    raw_row,
    create_raw_table,
    response_row,
    responses,
)
from tracklake.models import dimension, fact
from tracklake.models.staging import STG_ARTISTS, STG_TRACKS
from tracklake.operators.frames import derive
from tracklake.operators.joins import join_as_of
from tracklake.providers import feeds
from tracklake.providers.responses import classify_attempts
from tracklake.scratch import materialise

ROW_COUNT = 30_000
# Every third row gets the hot key 0; all other rows get the unique key n.
SKEWED_KEY = "if(n % 3 = 0, 0, n)"


def replicate_row(single_row_df, **columns):
    replicated_df = derive(
        single_row_df, n=f"explode(sequence(1, {ROW_COUNT}))"
    ).repartition(8)
    return materialise(derive(replicated_df, **columns).drop("n"))


def chart_pages(spark, **columns):
    page = response_row("deezer chart_tracks", {"data": deezer_items(1)})
    return replicate_row(
        responses(spark, [page]), request_id=f"bigint({SKEWED_KEY})", **columns
    )


def assert_complete_with_skew_join(result):
    assert len(result.collect()) == ROW_COUNT
    assert "skew=true" in final_plan(result)


def test_feed_items_handles_skewed_pages_per_request(cluster_like):
    assert_complete_with_skew_join(
        feeds.feed_items(chart_pages(cluster_like, page="n")).drop("item")
    )


def test_classify_attempts_handles_skewed_attempts_per_page(cluster_like):
    assert_complete_with_skew_join(
        classify_attempts(chart_pages(cluster_like, attempt="n"))
    )


def test_artist_joins_handle_skewed_tracks_per_artist(cluster_like):
    fields = f"n AS track_id, 'Song' AS track_name, {SKEWED_KEY} AS primary_artist_name"
    raw = replicate_row(
        create_raw_table(cluster_like, [raw_row(None)]),
        ordinal="bigint(n)",
        raw_data=f"to_json(struct({fields}, {SKEWED_KEY} AS artist_name))",
    )
    tracks = STG_TRACKS.only("artist_name_key").latest(raw)
    artists = dimension.build_history(STG_ARTISTS.daily(raw))
    assert_complete_with_skew_join(fact.with_artist(tracks, artists))
    assert_complete_with_skew_join(
        join_as_of(tracks, artists, "artist_name_key", calendar=raw)
    )
