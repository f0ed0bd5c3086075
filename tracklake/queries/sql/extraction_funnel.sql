WITH counts AS (
    SELECT run_date, provider, 0 AS raw, 0 AS valid, 0 AS first FROM api_responses
    UNION ALL SELECT run_date, provider, 1, 0, 0 FROM feed_items
    UNION ALL SELECT run_date, provider, 0, 1, (copy = 1)::INT FROM valid_items
)
SELECT
    run_date, provider,
    sum(raw)::BIGINT AS raw_count,
    sum(valid)::BIGINT AS valid_count,
    sum(first)::BIGINT AS unique_count,
    provider = 'deezer' AND unique_count < 50 AS below_minimum
FROM counts
WHERE provider IN ('spotify', 'deezer', 'lastfm')
GROUP BY run_date, provider
