-- DuckDB counts edits in bytes, so each pair's code points are first mapped to one-byte letters.
WITH names AS (
    SELECT artist_name_key AS name, list_distinct(string_split(artist_name_key, '')) AS letters
    FROM (SELECT artist_name_key FROM stg_tracks UNION SELECT artist_name_key FROM stg_artists)
    WHERE length(artist_name_key) >= 8
),
pairs AS (
    SELECT
        a.name AS name_a,
        b.name AS name_b,
        array_to_string(list_distinct(a.letters || b.letters), '') AS used
    FROM names AS a
    JOIN names AS b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
    WHERE levenshtein(a.name, b.name) <= 8
),
alphabet AS (SELECT string_agg(chr(n::INT), '') AS plain FROM range(1, 128) AS codes (n))
SELECT
    name_a, name_b,
    levenshtein(translate(name_a, used, plain), translate(name_b, used, plain))::INT AS edit_distance
FROM pairs, alphabet
WHERE edit_distance <= 2
