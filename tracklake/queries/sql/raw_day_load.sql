SELECT * FROM stored_days WHERE run_date NOT IN (SELECT run_date FROM landing_audit WHERE chosen)
UNION ALL
SELECT * FROM stream_landing_ingest
