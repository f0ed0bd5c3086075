-- Every raw row of the three tables, with its record as JSON where that is an object.
SELECT *, CASE WHEN json_type(try_cast(raw_data AS JSON)) = 'OBJECT' THEN raw_data::JSON END AS doc
FROM (
    SELECT 'tracks' AS entity, * FROM raw_tracks
    UNION ALL SELECT 'artists', * FROM raw_artists
    UNION ALL SELECT 'audio_features', * FROM raw_audio_features
)
