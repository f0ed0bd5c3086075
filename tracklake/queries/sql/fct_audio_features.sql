SELECT * EXCLUDE (edition) FROM fact_editions WHERE edition IS NULL
