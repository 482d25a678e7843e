-- Sessions usable at 2026-01-01 00:00 UTC and not logged out by then.
SELECT token, employee_id, created_at, expires_at FROM sessions s
WHERE created_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND expires_at > TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM rpc_calls r WHERE r.fn = 'logout' AND r.token = s.token
                  AND r.ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
