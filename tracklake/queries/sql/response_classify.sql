SELECT
    request_id, page, attempt, run_date, provider, endpoint, outcome,
    CASE WHEN outcome = 'api_error' THEN try_cast(
        json_extract_string(doc, if(provider = 'lastfm', '$.error', '$.error.code')) AS BIGINT
    ) END AS error_code,
    CASE WHEN outcome = 'api_error' THEN
        json_extract_string(doc, if(provider = 'lastfm', '$.message', '$.error.message'))
    END AS error_message,
    is_final
FROM judged_attempts
