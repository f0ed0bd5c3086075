"""Queries on captured API responses and the records extracted from them."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.text import join_strings
from tracklake.operators.frames import derive, union_by_name
from tracklake.providers import deezer, feeds, health, lastfm, responses, spotify
from tracklake.records import AUDIO_FEATURES
from tracklake.sources.inputs import InputTables

_LIST_SEPARATORS = {"all_artist_ids": ",", "genres": ", "}


def _flatten_records(records: DataFrame) -> DataFrame:
    """Convert array columns to delimited strings and drop the ``arrival`` column."""
    string_exprs = {
        name: join_strings(name, separator)
        for name, separator in _LIST_SEPARATORS.items()
        if name in records.columns
    }
    return derive(records.drop("arrival"), **string_exprs)


def response_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each captured request attempt as usable or by failure type."""
    return responses.classify_attempts(InputTables(spark, data_dir).responses())


def response_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id and name of every item on every usable page."""
    return responses.extract_items(InputTables(spark, data_dir).responses()).selectExpr(
        *responses.PAGE_KEY,
        "position",
        *responses.ORIGIN_COLUMNS,
        f"{responses.item_id()} AS item_id",
        f"{responses.item_name()} AS item_name",
    )


def page_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the pages read and items retained for each paginated request."""
    return feeds.request_summary(InputTables(spark, data_dir).responses())


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the track feeds per provider and day in arrival order, excluding failed feeds."""
    return feeds.arrival_log(InputTables(spark, data_dir).responses())


def extraction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks remaining after each cleaning step, per provider and day."""
    return health.extraction_funnel(InputTables(spark, data_dir).responses())


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries, failures and item yield per endpoint and day."""
    return health.endpoint_health(InputTables(spark, data_dir).responses())


def feed_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks that no other feed supplies, per feed type and day."""
    return health.feed_yield(InputTables(spark, data_dir).responses())


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and for how long each provider's failure rate was at least 50%."""
    return health.detect_outages(InputTables(spark, data_dir).responses())


def source_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each provider's daily availability as chart, search only or unavailable."""
    return health.diagnose(InputTables(spark, data_dir).responses())


def lastfm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract track records from the Last.fm chart."""
    return _flatten_records(lastfm.tracks(InputTables(spark, data_dir).responses()))


def lastfm_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records for Last.fm chart artists and artists that appear only on a track."""
    api_responses = InputTables(spark, data_dir).responses()
    return _flatten_records(lastfm.artists(api_responses, lastfm.tracks(api_responses)))


def deezer_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid track records from Deezer responses."""
    return _flatten_records(deezer.tracks(InputTables(spark, data_dir).responses()))


def deezer_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract artist records for Deezer tracks."""
    api_responses = InputTables(spark, data_dir).responses()
    return _flatten_records(deezer.artists(api_responses, deezer.tracks(api_responses)))


def deezer_artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract artist records from Deezer's full artist lookups."""
    return _flatten_records(
        deezer.artist_profiles(InputTables(spark, data_dir).responses())
    )


def spotify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid track records from Spotify responses."""
    return _flatten_records(spotify.tracks(InputTables(spark, data_dir).responses()))


def spotify_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records for credited artists from Spotify lookups."""
    api_responses = InputTables(spark, data_dir).responses()
    return _flatten_records(
        spotify.artists(api_responses, spotify.tracks(api_responses))
    )


def spotify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audio features from Spotify lookups for the extracted tracks."""
    api_responses = InputTables(spark, data_dir).responses()
    features = spotify.audio_features(api_responses, spotify.tracks(api_responses))
    return features.drop("arrival", *AUDIO_FEATURES.unchecked)


def credited_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artists credited on Spotify tracks each day and whether a lookup returned them."""
    api_responses = InputTables(spark, data_dir).responses()
    return spotify.credited_artists(api_responses, spotify.tracks(api_responses))


def placeholder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a placeholder feature record for each track from providers without audio features."""
    api_responses = InputTables(spark, data_dir).responses()
    features = union_by_name(
        provider.audio_features(api_responses, provider.tracks(api_responses))
        for provider in (lastfm, deezer)
    )
    return features.selectExpr(
        "run_date", "source", "* EXCEPT (run_date, source, arrival)"
    )
