-- Each page by its final attempt, with the elements of its list if it is usable and has one.
WITH envelopes (provider, endpoints, path, single) AS (
    VALUES
        ('lastfm', ['top_tracks', 'tag_top_tracks'], '$.tracks.track', false),
        ('lastfm', ['top_artists'], '$.artists.artist', false),
        ('lastfm', ['artist_top_tracks'], '$.toptracks.track', false),
        ('lastfm', ['similar_tracks'], '$.similartracks.track', false),
        ('lastfm', ['track_info'], '$.track', true),
        ('lastfm', ['artist_info'], '$.artist', true),
        ('deezer', ['chart_tracks', 'genre_chart', 'playlist_tracks', 'search_tracks'], '$.data', false),
        ('deezer', ['artist', 'track'], '$', true),
        ('spotify', ['search_tracks'], '$.tracks.items', false),
        ('spotify', ['playlist_tracks'], '$.items', false),
        ('spotify', ['artists_batch'], '$.artists', false),
        ('spotify', ['audio_features'], '$.audio_features', false),
        ('spotify', ['new_releases'], '$.albums.items', false),
        ('spotify', ['artist'], '$', true)
)
SELECT
    a.*,
    CASE
        WHEN outcome != 'usable' THEN NULL
        WHEN single THEN [json_extract(doc, path)]
        WHEN json_type(doc, path) = 'ARRAY' THEN json_extract(json_extract(doc, path), '$[*]')
    END AS elements,
    coalesce(len([x FOR x IN elements IF len(json_keys(x)) > 0]), 0) AS entry_count
FROM judged_attempts AS a
LEFT JOIN envelopes AS e ON e.provider = a.provider AND list_contains(e.endpoints, a.endpoint)
WHERE is_final
