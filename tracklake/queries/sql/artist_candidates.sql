-- Every named artist record as a staged row with its keys, ranked by recency.
-- DuckDB lower-cases letter by letter, so Unicode's two special cases are spelled out.
WITH staged AS (
    SELECT
        texts['artist_id'] AS artist_id_raw,
        texts['artist_name'] AS artist_name,
        lower(regexp_replace(
            replace(trim(artist_name, ' '), 'İ', 'i̇'), '(\pL)Σ($|\PL)', '\1ς\2', 'g'
        )) AS artist_name_key,
        json_extract_string(doc, '$.genres[*]') AS genres,
        CASE
            WHEN kinds['genres'] = 'ARRAY'
            THEN coalesce(array_to_string([coalesce(g, '') FOR g IN genres], ', '), '')
        END AS genres_str,
        if(length(genres[1]) > 0, genres[1], 'Unknown') AS primary_genre,
        integers['popularity'] AS listener_count,
        integers['followers'] AS follower_count,
        texts['image_url'] AS image_url,
        texts['source'] AS source,
        dates['ingested_at'] AS ingested_at,
        run_date, loaded_at, ordinal
    FROM raw_fields
    WHERE entity = 'artists' AND texts['artist_name'] IS NOT NULL
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY artist_name_key ORDER BY loaded_at DESC, run_date DESC, ordinal
    ) AS recency
FROM staged
