WITH snapshots (day, history_from, rebuy_from) AS (
    VALUES (DATE '2024-12-01', DATE '2024-06-05', DATE '2024-12-02')
)
SELECT * EXCLUDE (snapshot_date) FROM $features_by_snapshot
