SELECT
    model, column_name, rule,
    if(
        rule IN ('unique', 'accepted_values'),
        count(DISTINCT cell) FILTER (broken),
        count(*) FILTER (broken)
    ) AS failures,
    failures = 0 AS passed
FROM rule_verdicts
GROUP BY model, column_name, rule
