"""Daily movement in provider charts, and track rankings and totals by genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, expr, grouping_id

from tracklake.functions import exact
from tracklake.operators.frames import derive, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.numbering import add_row_number
from tracklake.operators.ranking import first_per_key, over, top_per_group
from tracklake.providers.endpoints import CHARTS
from tracklake.providers.registry import feed_items_with_track_id

_CHART_KEY = ["provider", "endpoint", "request_arg"]
_DAILY_CHART_KEY = [*_CHART_KEY, "run_date"]


def movement(responses: DataFrame) -> DataFrame:
    """Compare each track's rank in each daily chart snapshot with the previous snapshot."""
    chart_items = feed_items_with_track_id(responses, CHARTS).filter(
        "request_arg IS NOT NULL AND track_id IS NOT NULL"
    )
    entry_key = [*_DAILY_CHART_KEY, "track_id"]
    entries = first_per_key(
        chart_items.select(*entry_key, "arrival"), entry_key, ["arrival"]
    )
    ranked = add_row_number(entries, _DAILY_CHART_KEY, ["arrival"], "place", start=1)
    chart_dates = derive(
        ranked.select(_DAILY_CHART_KEY).distinct(),
        next_date=f"lead(run_date) {over(_CHART_KEY, ['run_date'])}",
    )
    # Emit each rank twice: as the current rank in its snapshot and the previous rank in the next.
    exploded_ranks = skew_safe_join(
        ranked, chart_dates, _DAILY_CHART_KEY, "inner"
    ).selectExpr(
        *_CHART_KEY,
        "track_id",
        "place",
        "posexplode(array(run_date, next_date)) AS (age, run_date)",
    )
    rank_comparison = summarise(
        exploded_ranks.filter("run_date IS NOT NULL"),
        entry_key,
        chart_rank="max(place) FILTER (WHERE age = 0)",
        previous_rank="max(place) FILTER (WHERE age = 1)",
    )
    return derive(
        rank_comparison,
        movement="""
            CASE
                WHEN previous_rank IS NULL THEN 'new'
                WHEN chart_rank IS NULL THEN 'dropped'
                WHEN chart_rank < previous_rank THEN 'up'
                WHEN chart_rank > previous_rank THEN 'down'
                ELSE 'same'
            END
        """,
    )


def top_per_genre(
    tracks: DataFrame, artists_with_genres: DataFrame, count: int = 10
) -> DataFrame:
    """Return the most played tracks per artist genre, ranked per source because scales differ."""
    order_by = ["play_count DESC NULLS LAST", "track_id"]
    # Only an artist's top N can be in a genre's top N. Pre-filtering to those also limits skew
    # from artists with many tracks.
    candidates = top_per_group(
        tracks, ["artist_name_key", "source"], order_by, count, "own_rank"
    )
    genres = artists_with_genres.selectExpr(
        "artist_name_key", "explode(array_distinct(genres)) AS genre"
    )
    genre_tracks = candidates.join(genres.filter("genre != ''"), "artist_name_key")
    return top_per_group(
        genre_tracks, ["genre", "source"], order_by, count, "genre_rank"
    ).select(
        "genre",
        "source",
        "genre_rank",
        "track_id",
        "track_name",
        "artist_name",
        "play_count",
        "popularity_normalised",
    )


def drill_down_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table over a cube of genre, era and tempo category.

    ``rolled_up`` is a bitmask of the rolled-up columns: 4 for genre, 2 for era, 1 for tempo.
    """
    dimensions = ["primary_genre", "era_bucket", "tempo_category"]
    totals = fact.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("track_count"),
        count_if("is_explicit").alias("explicit_count"),
        count_distinct("artist_surrogate_key").alias("artist_count"),
        expr(exact.mean("mood_score", 3)).alias("avg_mood_score"),
    )
    return totals.selectExpr("rolled_up", "* EXCEPT (rolled_up)")
