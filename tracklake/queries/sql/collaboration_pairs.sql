WITH credited AS (
    SELECT DISTINCT track_id, release_date, unnest(credits) AS id FROM track_candidates WHERE recency = 1
)
SELECT
    a.id AS artist_a, b.id AS artist_b, count(*) AS shared_tracks,
    min(a.release_date) AS first_release, max(a.release_date) AS last_release
FROM credited AS a
JOIN credited AS b USING (track_id)
WHERE '' < a.id AND a.id < b.id
GROUP BY ALL
