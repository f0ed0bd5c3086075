WITH yields AS (SELECT request_id, page, count(*) AS items FROM page_items GROUP BY ALL),
attempts AS (
    SELECT
        *,
        is_final AND outcome = 'usable' AS stands,
        bool_or(outcome != 'usable') OVER (PARTITION BY request_id, page) AS troubled
    FROM judged_attempts
    LEFT JOIN yields USING (request_id, page)
)
SELECT
    run_date, provider, endpoint,
    count(DISTINCT request_id) AS requests,
    count(*) AS attempts,
    count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
    count(*) FILTER (is_final) AS pages,
    count(*) FILTER (is_final AND NOT stands) AS failed_pages,
    count(*) FILTER (stands AND troubled) AS recovered_pages,
    count(*) FILTER (stands AND items IS NULL) AS empty_pages,
    coalesce(sum(items) FILTER (stands), 0)::BIGINT AS item_count,
    item_count > 0 AS healthy
FROM attempts
GROUP BY run_date, provider, endpoint
