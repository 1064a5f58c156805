"""Dates used by the built-in queries. Operators and jobs take dates as arguments."""

from datetime import date, datetime, timezone

from lapsewatch.functions.dates import month_starts
from lapsewatch.operators.snapshot import Snapshot

TRAINING_SNAPSHOT = Snapshot(date(2024, 12, 1))
RETRAINING_SNAPSHOT = Snapshot(date(2025, 6, 1))
# The last day for which orders are complete.
AS_OF = date(2025, 6, 30)
# Arrival cutoff for the initial load of stored tables. Later data is applied incrementally.
FIRST_BUILD = datetime(2025, 1, 1, tzinfo=timezone.utc)
FIRST_TRADING_DAY = date(2024, 1, 1)
BACKFILL_DAYS = month_starts(date(2024, 2, 1), date(2025, 5, 1))
WALK_FORWARD_DAYS = (date(2024, 5, 1), date(2024, 8, 1), date(2024, 11, 1))
# The days on which a version trained on ``TRAINING_SNAPSHOT`` scores the customer base.
SERVING_DAYS = month_starts(date(2025, 1, 1), date(2025, 5, 1))
