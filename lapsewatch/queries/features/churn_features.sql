WITH snapshots (day, history_from, rebuy_from) AS (
    VALUES (DATE '2024-12-01', DATE '-infinity', DATE '2024-12-01')
)
SELECT * EXCLUDE (snapshot_date) FROM $features_by_snapshot
