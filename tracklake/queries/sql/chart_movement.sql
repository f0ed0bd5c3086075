WITH firsts AS (
    SELECT provider, endpoint, request_arg, run_date, track_id, min(arrival) AS arrival
    FROM valid_items
    WHERE endpoint IN ('top_tracks', 'chart_tracks', 'genre_chart') AND request_arg IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY provider, endpoint, request_arg ORDER BY run_date) AS edition,
        row_number() OVER (PARTITION BY provider, endpoint, request_arg, run_date ORDER BY arrival)
            AS place
    FROM firsts
),
editions AS (SELECT DISTINCT provider, endpoint, request_arg, edition, run_date FROM ranked),
carried AS (SELECT * REPLACE (edition + 1 AS edition) FROM ranked)
SELECT
    provider, endpoint, request_arg, editions.run_date, track_id,
    ranked.place AS chart_rank,
    carried.place AS previous_rank,
    CASE
        WHEN carried.place IS NULL THEN 'new'
        WHEN ranked.place IS NULL THEN 'dropped'
        ELSE ['up', 'same', 'down'][2 + sign(ranked.place - carried.place)]
    END AS movement
FROM ranked
FULL JOIN carried USING (provider, endpoint, request_arg, edition, track_id)
JOIN editions USING (provider, endpoint, request_arg, edition)
