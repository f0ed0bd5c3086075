"""The trends mart: artist leaderboard, genre profiles, era trends and volume by source."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, struct, when
from pyspark.sql.types import StructType

from tracklake.functions import exact
from tracklake.functions.text import literal
from tracklake.operators.frames import derive
from tracklake.operators.ranking import filter_latest_day, top_per_group

SCHEMA = (
    "agg_type string, dimension_value string, track_count bigint, total_plays bigint, "
    "follower_count bigint, listener_count bigint, avg_popularity double, "
    "avg_danceability double, avg_energy double, avg_valence double, avg_tempo_bpm double, "
    "avg_mood_score double, era_bucket string, tempo_category string"
)

LEADERBOARD_SIZE = 100
LEADERBOARD_ORDER = ("total_plays DESC NULLS LAST", "artist_name NULLS LAST")
MIN_GENRE_TRACKS = 3

# The staged columns that the mart depends on.
TRACK_INPUTS = (
    "artist_name_key",
    "artist_name",
    "release_date",
    "play_count",
    "popularity_normalised",
    "source",
)
FEATURE_INPUTS = ("danceability", "energy", "valence", "tempo_bpm")


@dataclass(frozen=True)
class Section:
    """One aggregation in the mart; ``measures`` are SQL aggregates over the fact table.

    Rows are grouped by the raw ``column`` value and labelled afterwards, so nulls stay in a
    separate group from values that equal ``null_label``.
    """

    agg_type: str
    column: str
    measures: Mapping[str, str]
    null_label: str | None = None
    min_tracks: int = 1
    leaderboard: bool = False

    @property
    def label(self) -> str:
        if self.null_label is None:
            return self.column
        return f"coalesce({self.column}, {literal(self.null_label)})"

    def of_day(self, day_fact: DataFrame) -> DataFrame:
        """Aggregate this section over fact rows that share a single ``run_date``."""
        return _aggregate(day_fact, [self]).drop("run_date", "agg_type")

    def newest(self, stored_fact: DataFrame) -> DataFrame:
        return self.of_day(filter_latest_day(stored_fact))


_POPULARITY_MEASURES = {"avg_popularity": exact.mean("popularity_normalised", 1)}
_AUDIO_MEASURES = {
    f"avg_{name}": exact.mean(name, 3) for name in ("danceability", "energy", "valence")
}
_PROFILE_MEASURES = {
    **_POPULARITY_MEASURES,
    **_AUDIO_MEASURES,
    "avg_tempo_bpm": exact.mean("tempo_bpm", 1),
    "avg_mood_score": exact.mean("mood_score", 3),
}
# Artists are ranked by their most played track, so the leaderboard's total_plays is a maximum.
_REACH_MEASURES = {
    "total_plays": "max(play_count)",
    "follower_count": "max(follower_count)",
    "listener_count": "max(artist_listener_count)",
}
_VOLUME_MEASURES = {"total_plays": "try_sum(play_count)", **_POPULARITY_MEASURES}

ARTIST_REACH = Section(
    "top_artists", "artist_name", _REACH_MEASURES, "Unknown", leaderboard=True
)
TOP_ARTISTS = replace(
    ARTIST_REACH,
    measures={**_REACH_MEASURES, **_POPULARITY_MEASURES, **_AUDIO_MEASURES},
)
GENRES = Section(
    "genre_profile", "primary_genre", _PROFILE_MEASURES, "Unknown", MIN_GENRE_TRACKS
)
ERAS = Section("era_trends", "era_bucket", _PROFILE_MEASURES)
SOURCES = Section("pipeline_health", "source", _VOLUME_MEASURES)
SECTIONS = (TOP_ARTISTS, GENRES, ERAS, SOURCES)


def _case_by_section(
    sections: Sequence[Section], value: Callable[[Section], str]
) -> str:
    """Build a SQL CASE expression that selects ``value(section)`` by each row's grouping set."""
    conditions_by_sql = defaultdict(list)
    for section in sections:
        conditions_by_sql[value(section)].append(f"grouping({section.column}) = 0")
    branches = (
        f"WHEN {' OR '.join(conditions)} THEN {sql}"
        for sql, conditions in conditions_by_sql.items()
    )
    return f"CASE {' '.join(branches)} END"


def _aggregate(fact: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Aggregate the sections for each ``run_date`` in a single pass over the fact table."""
    columns = {
        "agg_type": _case_by_section(
            sections, lambda section: literal(section.agg_type)
        ),
        "dimension_value": _case_by_section(sections, lambda section: section.label),
        "track_count": "count(*)",
    }
    for name in dict.fromkeys(
        name for section in sections for name in section.measures
    ):
        columns[name] = _case_by_section(
            sections, lambda section: section.measures.get(name, "NULL")
        )
    has_min_tracks = _case_by_section(
        sections, lambda section: f"count(*) >= {section.min_tracks}"
    )

    group_columns = [section.column for section in sections]
    grouped = fact.groupingSets(
        [["run_date", column] for column in group_columns], "run_date", *group_columns
    )
    measures = (
        expr(sql).alias(name)
        for name, sql in {**columns, "_enough": has_min_tracks}.items()
    )
    aggregated = grouped.agg(*measures).filter("_enough")
    if leaderboard_types := [
        section.agg_type for section in sections if section.leaderboard
    ]:
        # Each non-leaderboard row is ranked in its own group, so the top-N filter never drops it.
        rank_group = when(
            ~col("agg_type").isin(leaderboard_types), struct(*group_columns)
        )
        aggregated = top_per_group(
            aggregated.withColumn("_contest", rank_group),
            ["run_date", "agg_type", "_contest"],
            LEADERBOARD_ORDER,
            LEADERBOARD_SIZE,
            "_rank",
        )
    return aggregated.selectExpr("run_date", *columns)


def build_daily(fact: DataFrame) -> DataFrame:
    """Build all sections for each ``run_date`` from a fact table with one row per track and day.

    Measures that a section does not define are null.
    """
    daily_mart = derive(
        _aggregate(fact, SECTIONS),
        era_bucket=f"CASE WHEN agg_type = '{ERAS.agg_type}' THEN dimension_value END",
        tempo_category="cast(NULL AS string)",
    )
    return daily_mart.selectExpr("run_date", *StructType.fromDDL(SCHEMA).names)


def build(stored_fact: DataFrame) -> DataFrame:
    """Build all sections from tracks whose deduplicated record has the latest ``run_date``."""
    return build_daily(filter_latest_day(stored_fact)).drop("run_date")


def top_artists_by_listeners(leaderboard: DataFrame, count: int = 20) -> DataFrame:
    """Return the ``count`` leaderboard artists with the most listeners."""
    artists = leaderboard.selectExpr(
        "dimension_value AS artist", "listener_count", "track_count"
    )
    sort_order = (desc_nulls_last("listener_count"), "artist", desc("track_count"))
    return artists.orderBy(*sort_order).limit(count)
