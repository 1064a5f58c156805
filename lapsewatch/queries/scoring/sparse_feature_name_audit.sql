WITH parsed AS $parse_sparse_requests,
expected AS (SELECT unnest(feature_cols) AS feature, true AS listed FROM $current_bundle)
SELECT feature,
       listed IS NOT NULL AS known,
       count(request_id) AS sent,
       count(*) FILTER (value <> 0) AS sent_non_zero,
       if(listed, (SELECT count(DISTINCT request_id) FROM parsed) - sent, 0) AS filled_with_zero
FROM parsed
FULL JOIN expected USING (feature)
GROUP BY feature, listed
