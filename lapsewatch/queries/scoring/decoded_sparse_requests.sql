WITH documents AS (SELECT DISTINCT * FROM sparse_requests),
maps AS (
    SELECT request_id, received_at, members[list_position(names, 'features')] AS features
    FROM $json_members
), fields AS (
    SELECT request_id, name, arg_max(member, place) AS member
    FROM (
        SELECT request_id, unnest(json_keys(features)) AS name,
               unnest(json_extract(features, '$.*')) AS member,
               generate_subscripts(json_keys(features), 1) AS place
        FROM maps
        WHERE json_type(features) = 'OBJECT'
    )
    GROUP BY ALL
)
SELECT request_id, received_at,
       json_type(features) IS NOT DISTINCT FROM 'OBJECT' AND count(name) = count(number) AS valid,
       map_from_entries(list((name, number)) FILTER (name IS NOT NULL)) AS sent
FROM maps
LEFT JOIN $member_numbers numbers USING (request_id)
GROUP BY request_id, received_at, features
