SELECT
    run_date, provider,
    row_number() OVER (PARTITION BY run_date, provider ORDER BY arrival) - 1 AS ordinal,
    endpoint, request_id, page, position, item_id, item_name
FROM feed_items
