SELECT * FROM stored_days WHERE run_date NOT IN (SELECT run_date FROM provider_extract WHERE landed)
UNION ALL
SELECT entity, run_date, count(*), count(DISTINCT id), max(loaded_at) FROM extracted_rows GROUP BY ALL
