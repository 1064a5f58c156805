WITH documents AS (FROM health_probes)
SELECT probe_id, ts, replica,
       coalesce(
           http_status = 200
           AND json_extract_string(members[list_position(names, 'status')], '$') = 'ok', false
       ) AS ok,
       members[list_position(names, 'n_features_expected')] AS answered_width,
       members[list_position(names, 'threshold_top10')] AS answered_threshold
FROM $json_members
