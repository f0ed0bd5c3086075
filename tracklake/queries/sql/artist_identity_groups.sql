WITH RECURSIVE mentions AS (
    SELECT DISTINCT
        lower(regexp_replace(replace(trim(name, ' '), 'İ', 'i̇'), '(\pL)Σ($|\PL)', '\1ς\2', 'g')) AS name,
        nullif(id, '') AS id
    FROM (
        SELECT artist_name AS name, artist_id_raw AS id FROM artist_candidates
        UNION SELECT primary_artist_name, primary_artist_id FROM raw_typed_extract
    )
    WHERE trim(name, ' ') != ''
),
reach (name, other) AS (
    SELECT name, name FROM mentions
    UNION
    SELECT reach.name, far.name
    FROM reach
    JOIN mentions AS near ON near.name = reach.other
    JOIN mentions AS far ON far.id = near.id
)
SELECT
    reach.name AS artist_name_key,
    min(other) AS group_key,
    count(DISTINCT other) AS name_count,
    count(DISTINCT id) AS id_count
FROM reach
JOIN mentions ON mentions.name = other
GROUP BY ALL
