"""Entity resolution for songs and artists across providers and spelling variants."""

from pyspark.sql import DataFrame

from tracklake.functions.text import name_key
from tracklake.models.staging import parse_records
from tracklake.operators.edit_distance import find_similar_pairs
from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.graphs import connected_components, relabel
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.ranking import first_per_key
from tracklake.records import ARTISTS, TRACKS
from tracklake.scratch import checkpoint

IMPUTED_FEATURES = ("danceability", "energy", "valence", "tempo_bpm")
MAX_DURATION_GAP_MS = 2000
# Shorter names are often similar by chance, causing false matches.
MIN_VARIANT_LENGTH = 8

_SONG_KEY = ["artist_name_key", "title"]
# Duration bands start at 0. These sentinels hold candidates with no duration, and all candidates.
_UNTIMED, _ANY_DURATION = -2, -3


def _find_best_matches(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the best candidate for each distinct target song and ``duration`` (0 if unknown).

    Candidates are deduplicated and joined only to targets in nearby duration bands, which avoids
    an all-pairs comparison for titles with many recordings.
    """
    band = f"duration div {MAX_DURATION_GAP_MS}"
    by_duration = derive(
        candidates,
        band=f"if(duration > 0, {band}, {_UNTIMED})",
        length="nullif(duration, 0)",
    )
    banded_candidates = union_by_name(
        [by_duration, derive(candidates, band=f"{_ANY_DURATION}L")]
    )
    unique_candidates = summarise(
        banded_candidates,
        [*_SONG_KEY, "band", "length"],
        matched_track_id="min(track_id)",
    )
    search_bands = f"array({band} - 1, {band}, {band} + 1, {_UNTIMED})"
    banded_targets = derive(
        targets.select(*_SONG_KEY, "duration").distinct(),
        band=f"explode(if(duration > 0, {search_bands}, array({_ANY_DURATION}L)))",
    )
    pairs = derive(
        banded_targets.join(unique_candidates, [*_SONG_KEY, "band"]),
        duration_gap_ms="abs(duration - length)",
    )
    matches = pairs.filter(
        f"duration_gap_ms IS NULL OR duration_gap_ms <= {MAX_DURATION_GAP_MS}"
    )
    return first_per_key(
        matches,
        [*_SONG_KEY, "duration"],
        ["duration_gap_ms NULLS LAST", "matched_track_id"],
    )


def impute_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Impute features for Last.fm and Deezer tracks from the Spotify track with the same artist
    and title and the closest duration. Records without a source are legacy Spotify records.
    """
    songs = checkpoint(
        tracks.selectExpr(
            "track_id",
            "source",
            "artist_name_key",
            f"{name_key('track_name')} AS title",
            "greatest(duration_ms, 0) AS duration",
        )
    )
    targets = songs.filter("source IN ('lastfm', 'deezer')")
    candidates = songs.filter(
        "coalesce(source, 'spotify') = 'spotify' AND artist_name_key != '' AND title != ''"
    )
    matched = skew_safe_join(
        targets, _find_best_matches(targets, candidates), [*_SONG_KEY, "duration"]
    )
    feature_lookup = features.selectExpr(
        "track_id AS matched_track_id", *IMPUTED_FEATURES
    )
    return skew_safe_join(matched, feature_lookup, ["matched_track_id"]).select(
        "track_id", "source", "matched_track_id", "duration_gap_ms", *IMPUTED_FEATURES
    )


def resolve_artist_identities(
    raw_tracks: DataFrame, raw_artists: DataFrame
) -> DataFrame:
    """Group artist name keys that are transitively connected by shared ids, over all history."""
    mentions = union_by_name(
        parse_records(raw, entity, [id_field, name_field]).selectExpr(
            f"{name_key(name_field)} AS name", f"nullif({id_field}, '') AS id"
        )
        for raw, entity, id_field, name_field in [
            (raw_artists, ARTISTS, "artist_id", "artist_name"),
            (raw_tracks, TRACKS, "primary_artist_id", "primary_artist_name"),
        ]
    )
    name_id_pairs = checkpoint(mentions.filter("name != ''").distinct())
    # Link each id's names to the smallest one, which connects them without generating all pairs.
    canonical_names = summarise(
        name_id_pairs.filter("id IS NOT NULL"), ["id"], owner="min(name)"
    )
    name_edges = checkpoint(skew_safe_join(name_id_pairs, canonical_names, ["id"]))
    labels = connected_components(
        name_edges.selectExpr("name AS source", "owner AS target")
    )

    names = summarise(name_edges, ["name"], ids="count_if(name = owner)")
    members = checkpoint(relabel(derive(names, label="name"), labels, "label"))
    groups = summarise(
        members,
        ["label"],
        group_key="min(name)",
        name_count="count(*)",
        id_count="sum(ids)",
    )
    return skew_safe_join(members, groups, ["label"]).selectExpr(
        "name AS artist_name_key", "group_key", "name_count", "id_count"
    )


def find_name_variants(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return all pairs of artist name keys with an edit distance of 1 or 2."""
    name_keys = union_by_name(
        df.selectExpr("artist_name_key AS text") for df in (tracks, artists)
    )
    pairs = find_similar_pairs(
        name_keys.filter(f"length(text) >= {MIN_VARIANT_LENGTH}").distinct()
    )
    return pairs.toDF("name_a", "name_b", "edit_distance")
