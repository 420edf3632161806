-- Loans created or modified on or after 2026-06-14 00:00 UTC.
SELECT * FROM loans
WHERE created_at >= TIMESTAMPTZ '2026-06-14 00:00:00+00' OR modified_at >= TIMESTAMPTZ '2026-06-14 00:00:00+00'
