-- Role check of each authenticated call of a known function.
WITH c AS (SELECT call_id, min(ts) AS ts, min(token) AS token, min(fn) AS fn FROM rpc_calls GROUP BY call_id),
r AS (SELECT c.*, e.id AS actor_id, e.role AS actor_role, e.status AS st FROM c
      LEFT JOIN sessions s ON s.token = c.token AND s.expires_at > c.ts LEFT JOIN employees e ON e.id = s.employee_id)
SELECT call_id, fn, actor_id, actor_role,
  CASE WHEN fn = 'logout' THEN NULL
       WHEN actor_id IS NULL THEN 'AUTH_INVALID' WHEN st = 'dismissed' THEN 'AUTH_DISMISSED'
       WHEN fn IN ('set_my_lang', 'mark_notification_read', 'mark_all_read', 'create_advance_request', 'submit_work') THEN NULL
       WHEN fn IN ('advance_stage', 'create_task', 'update_task', 'cancel_task', 'create_payment')
            AND actor_role IN ('admin', 'technologist') THEN NULL
       WHEN fn IN ('create_batch', 'update_batch') AND actor_role IN ('admin', 'technologist', 'cutter') THEN NULL
       WHEN fn IN ('create_employee', 'update_employee', 'dismiss_employee', 'reactivate_employee', 'archive_batch',
                   'cancel_batch', 'reopen_batch', 'resolve_advance_request', 'create_expense')
            AND actor_role = 'admin' THEN NULL
       ELSE 'FORBIDDEN' END AS error_code
FROM r
WHERE fn IN ('logout', 'set_my_lang', 'mark_notification_read', 'mark_all_read', 'create_advance_request', 'submit_work',
             'advance_stage', 'create_task', 'update_task', 'cancel_task', 'create_payment', 'create_batch',
             'update_batch', 'create_employee', 'update_employee', 'dismiss_employee', 'reactivate_employee',
             'archive_batch', 'cancel_batch', 'reopen_batch', 'resolve_advance_request', 'create_expense')
