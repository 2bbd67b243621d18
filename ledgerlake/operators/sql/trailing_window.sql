-- Stored transactions at or after 2025-03-01 12:00 UTC minus 48 hours.
SELECT * FROM txn_state WHERE event_time >= TIMESTAMPTZ '2025-02-27 12:00:00+00'
