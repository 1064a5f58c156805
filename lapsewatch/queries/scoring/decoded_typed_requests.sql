WITH documents AS (SELECT DISTINCT * FROM typed_requests),
expected AS (
    SELECT *, unnest([
        'freq_180', 'spend_total', 'spend_avg', 'coupon_rate', 'recency_days', 'tenure_days',
        'arpu', 'share_Accesorio', 'share_Cerveza', 'share_Destilado', 'share_Vino',
        'region', 'canal'
    ]) AS name, unnest(range(13)) AS place
    FROM $json_members
), fields AS (
    SELECT request_id, received_at, user_id, document IS NULL AS malformed, name, place,
           members[list_position(names, name)] AS member,
           -- A number too small for a double is read as 0, but it is not whole.
           name IN regexp_extract_all(body, '"(\w+)"\s*:\s*"?-?[1-9][\d.]*[eE]-\d{3}', 1) AS is_tiny
    FROM expected
), checked AS (
    SELECT *,
           CASE WHEN number = floor(number) AND NOT (number = 0 AND is_tiny) THEN coalesce(
               try_cast(spelling AS BIGINT),
               if(abs(number) < 1e18, try_cast(number AS BIGINT), NULL)
           ) END AS whole,
           CASE WHEN name IN ('region', 'canal') THEN json_type(member) IS DISTINCT FROM 'VARCHAR'
                WHEN name IN ('freq_180', 'recency_days', 'tenure_days') THEN whole IS NULL
                ELSE number IS NULL END AS fails
    FROM $member_numbers
)
SELECT request_id, received_at, user_id,
       CASE WHEN malformed THEN 'malformed' WHEN bool_or(fails) THEN 'bad_fields' END
           AS reject_reason,
       string_agg(name, ',' ORDER BY place) FILTER (fails AND NOT malformed) AS bad_fields,
       map_from_entries(list((name, number))) AS numbers,
       map_from_entries(list((name, whole))) AS wholes,
       map_from_entries(list((name, spelling))) AS texts
FROM checked
GROUP BY request_id, received_at, user_id, malformed
