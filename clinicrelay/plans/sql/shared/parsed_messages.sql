-- Every message and every letter's original, with the type and members of its first JSON value.
-- DuckDB refuses trailing text, accepts NaN and trailing commas, and takes the first of repeated
-- keys. So the first value is cut out by counting brackets, and the rest is made up for here.
WITH texts AS (
    SELECT *, ltrim(msg_value, E' \t\r\n') AS text
    FROM (
        SELECT * FROM stored_messages
        UNION ALL BY NAME
        SELECT 'letters' AS feed, source_topic, msg_partition, msg_offset, is_letter,
            original AS msg_value
        FROM opened_letters
    )
), cut AS (
    SELECT *, left(text, list_reduce(
        list_transform(
            regexp_extract_all(text || ' ', '(?s)"(?:[^"\\]|\\.)*"|[^"{}\[\]]+|.'),
            lambda token: {
                'depth': (token IN ('{', '['))::INT - (token IN ('}', ']'))::INT,
                'size': length(token)
            }
        ),
        lambda seen, token: CASE WHEN seen.depth = 0 THEN seen
            ELSE {'depth': seen.depth + token.depth, 'size': seen.size + token.size} END
    ).size) AS first_text
    FROM texts
), checked AS (
    SELECT * EXCLUDE (text, first_text), CASE
        WHEN regexp_matches(text, '^null\b') THEN 'null'
        WHEN json_valid(first_text) AND NOT regexp_matches(
            regexp_replace(first_text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]'
        ) THEN first_text
    END AS root
    FROM cut
), listed AS (
    SELECT * EXCLUDE (root), json_type(root) AS root_type,
        json_keys(root) AS names, json_extract(root, '$.*') AS members
    FROM checked
)
SELECT * EXCLUDE (names, members),
    [{'name': name, 'value': members[i]} FOR name, i IN names] AS occurrences,
    map_from_entries([(name, members[i]) FOR name, i IN names IF name NOT IN names[i + 1:]]) AS body
FROM listed
