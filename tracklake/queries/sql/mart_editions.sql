-- The mart over each edition of the fact. Means are rounded in whole billionths, hence exactly.
WITH members AS (
    SELECT
        *,
        unnest(['top_artists', 'genre_profile', 'era_trends', 'pipeline_health']) AS agg_type,
        unnest([artist_name, primary_genre, era_bucket, source]) AS label
    FROM fact_editions
    QUALIFY run_date = max(run_date) OVER (PARTITION BY edition)
),
readings AS (
    SELECT
        edition, agg_type, label,
        unnest(['popularity', 'tempo', 'danceability', 'energy', 'valence', 'mood']) AS measure,
        unnest([10, 10, 1000, 1000, 1000, 1000]) AS steps,
        unnest([popularity_normalised, tempo_bpm, danceability, energy, valence, mood_score]) AS x
    FROM members
),
totals AS (
    SELECT
        edition, agg_type, label, measure, steps,
        sum((x::DECIMAL(28, 9) * 1000000000)::HUGEINT) * steps AS total,
        nullif(count(x), 0)::HUGEINT * 1000000000 AS weight
    FROM readings
    GROUP BY edition, agg_type, label, measure, steps
),
means AS (
    SELECT
        [edition::VARCHAR, agg_type, label] AS cell,
        map_from_entries(
            list((measure, sign(total) * ((2 * abs(total) + weight) // (2 * weight)) / steps))
        ) AS mean
    FROM totals
    GROUP BY ALL
),
counts AS (
    SELECT
        edition, agg_type, label, [edition::VARCHAR, agg_type, label] AS cell,
        agg_type = 'top_artists' AS by_artist,
        agg_type = 'pipeline_health' AS by_source,
        count(*) AS track_count,
        max(play_count) AS peak_plays,
        sum(play_count) AS all_plays,
        max(follower_count) AS followers,
        max(artist_listener_count) AS listeners
    FROM members
    GROUP BY edition, agg_type, label
)
SELECT
    edition,
    agg_type,
    if(by_source, label, coalesce(label, 'Unknown')) AS dimension_value,
    track_count,
    CASE WHEN by_artist THEN peak_plays WHEN by_source THEN all_plays::BIGINT END AS total_plays,
    if(by_artist, followers, NULL) AS follower_count,
    if(by_artist, listeners, NULL) AS listener_count,
    mean['popularity'] AS avg_popularity,
    if(by_source, NULL, mean['danceability']) AS avg_danceability,
    if(by_source, NULL, mean['energy']) AS avg_energy,
    if(by_source, NULL, mean['valence']) AS avg_valence,
    if(by_source OR by_artist, NULL, mean['tempo']) AS avg_tempo_bpm,
    if(by_source OR by_artist, NULL, mean['mood']) AS avg_mood_score,
    if(agg_type = 'era_trends', label, NULL) AS era_bucket,
    NULL::VARCHAR AS tempo_category
FROM counts
JOIN means USING (cell)
WHERE agg_type != 'genre_profile' OR track_count >= 3
QUALIFY NOT by_artist OR row_number() OVER (
    PARTITION BY edition, agg_type ORDER BY peak_plays DESC NULLS LAST, label NULLS LAST
) <= 100
