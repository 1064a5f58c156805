SELECT request_id, unnest(map_keys(sent)) AS feature, unnest(map_values(sent)) AS value
FROM $decoded_sparse_requests
WHERE valid
