-- Each distinct call's actor as of the call.
WITH c AS (SELECT call_id, min(ts) AS ts, min(token) AS token FROM rpc_calls GROUP BY call_id)
SELECT c.call_id, c.ts, c.token, e.id AS actor_id,
       CASE WHEN e.id IS NULL THEN 'AUTH_INVALID' WHEN e.status = 'dismissed' THEN 'AUTH_DISMISSED' END AS auth_error
FROM c LEFT JOIN sessions s ON s.token = c.token AND s.expires_at > c.ts
LEFT JOIN employees e ON e.id = s.employee_id
