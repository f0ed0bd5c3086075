SELECT
    model, column_name, rule, row_key,
    if(rule = 'accepted_range', NULL, cell) AS bad_text,
    if(rule = 'accepted_range', cell::DOUBLE, NULL) AS bad_number
FROM rule_verdicts
WHERE broken AND starts_with(model, 'stg_')
