WITH totals AS (
    SELECT
        grouping(primary_genre, era_bucket, tempo_category)::INT AS rolled_up,
        primary_genre, era_bucket, tempo_category,
        count(*) AS track_count,
        count(*) FILTER (is_explicit) AS explicit_count,
        count(DISTINCT artist_surrogate_key) AS artist_count,
        sum(round(mood_score * 1000)::HUGEINT) AS thousandths,
        count(mood_score) AS moods
    FROM fct_audio_features
    GROUP BY CUBE (primary_genre, era_bucket, tempo_category)
    HAVING count(*) > 0
)
SELECT
    * EXCLUDE (thousandths, moods),
    sign(thousandths) * ((2 * abs(thousandths) + moods) // (2 * moods)) / 1000 AS avg_mood_score
FROM totals
