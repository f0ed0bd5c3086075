-- Every complete track record as a staged row, ranked by recency overall and within its day.
WITH converted AS (
    SELECT
        *,
        CASE
            WHEN texts['source'] = 'lastfm' THEN try(coalesce(integers['duration_ms'], 0) * 1000)
            ELSE integers['duration_ms']
        END AS millis,
        CASE WHEN texts['source'] = 'lastfm' THEN NULL ELSE integers['popularity'] END AS score
    FROM raw_fields
    WHERE entity = 'tracks' AND texts['track_id'] IS NOT NULL AND texts['track_name'] IS NOT NULL
)
SELECT
    texts['track_id'] AS track_id,
    texts['primary_artist_id'] AS artist_id,
    lower(regexp_replace(
        replace(trim(texts['primary_artist_name'], ' '), 'İ', 'i̇'), '(\pL)Σ($|\PL)', '\1ς\2', 'g'
    )) AS artist_name_key,
    texts['album_id'] AS album_id,
    texts['track_name'] AS track_name,
    texts['primary_artist_name'] AS artist_name,
    texts['album_name'] AS album_name,
    texts['album_type'] AS album_type,
    CASE
        WHEN regexp_full_match(texts['release_date'], '\d{4}(-\d\d(-\d\d)?)?')
            AND texts['release_date'] >= '0001'
        THEN try_cast(left(texts['release_date'] || '-01-01', 10) AS DATE)
    END AS release_date,
    millis AS duration_ms,
    sign(millis) * ((abs(millis::HUGEINT) + 300) // 600) / 100 AS duration_minutes,
    booleans['explicit'] AS is_explicit,
    integers['popularity'] AS play_count,
    score AS popularity_score,
    coalesce(
        score::DOUBLE,
        least(100, round(100 * ln(greatest(coalesce(play_count, 1), 1)::DOUBLE + 1) / ln(2e7)))
    ) AS popularity_normalised,
    texts['preview_url'] AS preview_url,
    texts['source'] AS source,
    dates['ingested_at'] AS ingested_at,
    run_date,
    json_extract_string(doc, '$.all_artist_ids[*]') AS credits,
    row_number() OVER (
        PARTITION BY texts['track_id'] ORDER BY loaded_at DESC, run_date DESC, ordinal
    ) AS recency,
    row_number() OVER (
        PARTITION BY texts['track_id'], run_date ORDER BY loaded_at DESC, ordinal
    ) AS day_recency
FROM converted
