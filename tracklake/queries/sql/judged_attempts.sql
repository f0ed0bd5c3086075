-- Each distinct attempt with its parsed body and its outcome.
WITH parsed AS (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM api_responses)
SELECT
    *,
    CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status = 429 THEN 'rate_limited'
        WHEN status >= 500 THEN 'server_error'
        WHEN status = 401 AND provider = 'spotify' THEN 'token_expired'
        WHEN status BETWEEN 400 AND 499 THEN 'client_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN provider IN ('lastfm', 'deezer') AND json_exists(doc, '$.error') THEN 'api_error'
        ELSE 'usable'
    END AS outcome,
    attempt = max(attempt) OVER (PARTITION BY request_id, page) AS is_final
FROM parsed
