-- The rows that reach a facility. texts holds their top-level non-blank strings.
SELECT *, map_from_entries([
    (member.key, member.value ->> '$') FOR member IN map_entries(body)
    IF json_type(member.value) = 'VARCHAR' AND regexp_matches(member.value ->> '$', '[^\x00-\x20]')
]) AS texts
FROM routing_decisions
WHERE reason IS NULL
