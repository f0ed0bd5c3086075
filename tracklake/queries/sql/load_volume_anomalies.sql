WITH counts AS (
    SELECT entity, texts['source'] AS source, run_date, count(*) AS n FROM raw_fields GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
    FROM counts
),
days AS (
    SELECT entity, source, day, max(if(run_date = day, n, 0)) AS row_count
    FROM counts JOIN calendar ON day >= run_date
    GROUP BY ALL
),
compared AS (
    SELECT own.entity, own.source, own.day AS run_date, own.row_count, median(past.row_count) AS usual_count
    FROM days AS own
    JOIN days AS past
        ON past.entity = own.entity AND past.source IS NOT DISTINCT FROM own.source
        AND own.day - past.day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < usual_count THEN 'thin' ELSE 'surge' END
        AS finding
FROM compared
WHERE usual_count > 0 AND row_count NOT BETWEEN usual_count / 2 AND usual_count * 2
