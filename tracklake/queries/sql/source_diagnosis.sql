WITH probes AS (
    SELECT
        p.*, i.position, i.item_name,
        p.provider || ' ' || p.endpoint IN ('lastfm top_tracks', 'deezer chart_tracks') AS chart,
        p.provider = 'deezer' AND p.endpoint = 'search_tracks' AS searched
    FROM final_pages AS p
    LEFT JOIN page_items AS i USING (request_id, page)
    WHERE p.provider IN ('lastfm', 'deezer')
)
SELECT
    run_date, provider,
    bool_or(chart AND outcome = 'usable') AS chart_ok,
    count(position) FILTER (chart) AS chart_count,
    first(item_name ORDER BY feed_rank, request_id, page, position)
        FILTER (chart AND position IS NOT NULL) AS sample_title,
    first(outcome ORDER BY feed_rank, request_id, page)
        FILTER (chart AND outcome != 'usable') AS chart_error,
    bool_or(searched AND outcome = 'usable') AS search_ok,
    count(position) FILTER (searched) AS search_count,
    max(try_cast(doc.total AS BIGINT)) FILTER (searched AND outcome = 'usable') AS search_total,
    CASE
        WHEN chart_count > 0 THEN 'chart_works'
        WHEN search_count > 0 THEN 'search_only'
        ELSE 'unreachable'
    END AS verdict
FROM probes
GROUP BY run_date, provider
