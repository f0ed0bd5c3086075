SELECT edition AS run_date, * EXCLUDE (edition) FROM mart_editions WHERE edition IS NOT NULL
