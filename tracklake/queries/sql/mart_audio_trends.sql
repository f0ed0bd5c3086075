SELECT * EXCLUDE (edition) FROM mart_editions WHERE edition IS NULL
