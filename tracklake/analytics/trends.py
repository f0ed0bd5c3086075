"""Day-over-day catalogue trends.

Every window and array here has at most one entry per day, so the number of days bounds its size.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit

from tracklake.operators.frames import derive, collect_distinct_periods, summarise
from tracklake.operators.ranking import first_per_key, over, top_per_group
from tracklake.scratch import checkpoint


def compute_play_deltas(daily_tracks: DataFrame) -> DataFrame:
    """Return each cumulative play count with its delta from the track's previous observation.

    Only lastfm provides play counts, and it reports an unknown count as 0.
    """
    observed_df = daily_tracks.filter("source = 'lastfm' AND play_count > 0")
    track_window = over(["track_id"], ["run_date"])
    deltas_df = derive(
        observed_df.select("run_date", "track_id", "track_name", "play_count"),
        previous_date=f"lag(run_date) {track_window}",
        plays_gained=f"play_count - lag(play_count) {track_window}",
    )
    return derive(
        deltas_df, plays_per_day="plays_gained / datediff(run_date, previous_date)"
    )


def find_trending_tracks(daily_tracks: DataFrame, count: int = 20) -> DataFrame:
    """Return each day's top tracks by plays gained per day since their previous observation."""
    gains_df = compute_play_deltas(daily_tracks).filter("plays_gained > 0")
    ranked_df = top_per_group(
        gains_df, ["run_date"], ["plays_per_day DESC", "track_id"], count, "trend_rank"
    )
    return ranked_df.selectExpr(
        "run_date", "trend_rank", "* EXCEPT (run_date, trend_rank)"
    )


def find_play_count_regressions(daily_tracks: DataFrame) -> DataFrame:
    """Find cumulative play counts below an earlier peak, which means one of the two is wrong."""
    running_window = over(["track_id"], ["run_date"])
    peaks_df = derive(
        compute_play_deltas(daily_tracks),
        peak=f"max(struct(play_count, run_date)) {running_window}",
    )
    return peaks_df.filter("play_count < peak.play_count").selectExpr(
        "track_id",
        "run_date",
        "play_count",
        "peak.run_date AS peak_date",
        "peak.play_count - play_count AS shortfall",
    )


def _collect_appearances(observations: DataFrame) -> DataFrame:
    """Collect each track's ``days`` and their indices (``loads``) in the load-date ``calendar``."""
    track_days_df = checkpoint(
        summarise(observations, ["track_id"], days="sort_array(collect_set(run_date))")
    )
    load_days = collect_distinct_periods(
        track_days_df.selectExpr("explode(days) AS run_date")
    )
    calendar_col = from_json(lit(json.dumps(load_days, default=str)), "array<date>")
    return derive(
        track_days_df.withColumn("calendar", calendar_col),
        loads="transform(days, day -> cast(array_position(calendar, day) - 1 AS int))",
    )


def find_streaks(observations: DataFrame) -> DataFrame:
    """Summarise each track's streaks of consecutive loads, given ``track_id`` and ``run_date``.

    A calendar day with no load does not break a streak.
    """
    is_streak_start = "i -> get(loads, i - 1) IS DISTINCT FROM loads[i] - 1"
    starts = f"filter(sequence(0L, size(loads) - 1), {is_streak_start})"
    lengths = "transform(starts, (start, n) -> coalesce(get(starts, n + 1), size(loads)) - start)"
    streaks_df = derive(
        derive(_collect_appearances(observations), starts=starts), lengths=lengths
    )
    return streaks_df.selectExpr(
        "track_id",
        "array_min(days) AS first_seen",
        "array_max(days) AS last_seen",
        "cast(size(days) AS bigint) AS days_seen",
        "cast(size(starts) AS bigint) AS streaks",
        "array_max(lengths) AS longest_streak",
        "days[starts[array_position(lengths, array_max(lengths)) - 1]] AS longest_from",
        "if(array_max(loads) = size(calendar) - 1, element_at(lengths, -1), 0) AS current_streak",
    )


def compute_churn(observations: DataFrame) -> DataFrame:
    """Count the new, retained, returning and dropped tracks for each load."""
    appearances_df = _collect_appearances(observations).selectExpr(
        "*", "posexplode(loads) AS (i, load)"
    )
    event_type = (
        "CASE WHEN i = 0 THEN 'new_tracks' WHEN loads[i - 1] = load - 1 THEN 'stayed' "
        "ELSE 'returned' END"
    )
    dropped_date = "if(get(loads, i + 1) = load + 1, NULL, get(calendar, load + 1))"
    events_df = appearances_df.selectExpr(
        f"stack(2, calendar[load], {event_type}, {dropped_date}, 'dropped') AS (run_date, event)"
    )
    event_names = ("new_tracks", "stayed", "returned", "dropped")
    return summarise(
        events_df.filter("run_date IS NOT NULL"),
        ["run_date"],
        tracks="count_if(event != 'dropped')",
        **{name: f"count_if(event = '{name}')" for name in event_names},
    )


def compute_follower_growth(artist_candidates: DataFrame) -> DataFrame:
    """Compute week-over-week growth in end-of-week follower counts per artist and source."""
    # A count of 0 is a placeholder, not a measurement.
    valid_df = derive(
        artist_candidates.filter("follower_count > 0"),
        week_start="trunc(run_date, 'week')",
    )
    partition_cols = ["artist_name_key", "source"]
    latest_first = ["run_date DESC", "loaded_at DESC", "ordinal"]
    weekly_df = first_per_key(valid_df, [*partition_cols, "week_start"], latest_first)
    week_window = over(partition_cols, ["week_start"])
    has_previous_week = f"lag(week_start) {week_window} = date_sub(week_start, 7)"
    lagged_df = weekly_df.selectExpr(
        *partition_cols,
        "week_start",
        "follower_count AS followers",
        f"CASE WHEN {has_previous_week} THEN lag(follower_count) {week_window} END AS previous_followers",
    )
    return derive(
        lagged_df,
        follower_change="followers - previous_followers",
        growth_rate="(followers - previous_followers) / previous_followers",
    )
