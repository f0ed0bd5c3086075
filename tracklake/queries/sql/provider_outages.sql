WITH bad_minutes AS (
    SELECT
        provider,
        date_trunc('minute', fetched_at) AS started,
        count(*) AS attempts,
        count(*) FILTER (outcome != 'usable') AS failures,
        count(*) FILTER (outcome = 'rate_limited') AS rate_limited
    FROM judged_attempts
    GROUP BY ALL
    HAVING 2 * failures >= attempts
),
runs AS (
    SELECT *, epoch(started) - 60 * row_number() OVER (PARTITION BY provider ORDER BY started) AS run
    FROM bad_minutes
)
SELECT
    provider,
    min(started) AS started_at,
    max(started) + INTERVAL 1 MINUTE AS ended_at,
    sum(attempts)::BIGINT AS attempts,
    sum(failures)::BIGINT AS failures,
    sum(rate_limited)::BIGINT AS rate_limited
FROM runs
GROUP BY provider, run
