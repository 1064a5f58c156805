WITH snapshots AS (
    SELECT first_day::DATE AS day, DATE '-infinity' AS history_from, first_day::DATE AS rebuy_from
    FROM generate_series(DATE '2024-02-01', DATE '2025-05-01', INTERVAL 1 MONTH) months (first_day)
)
SELECT * FROM $features_by_snapshot
