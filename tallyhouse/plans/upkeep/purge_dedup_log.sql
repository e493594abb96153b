SELECT * FROM event_dedup
WHERE received_at >= TIMESTAMPTZ '2026-06-15 03:00:00+00' - INTERVAL 48 HOURS
