SELECT
    provider,
    time_bucket(INTERVAL 5 MINUTE, fetched_at) AS interval_start,
    count(*) AS attempts,
    count(*) FILTER (outcome != 'usable') AS failures,
    count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
    failures / attempts >= 0.5 AS alert
FROM judged_attempts
GROUP BY provider, interval_start
