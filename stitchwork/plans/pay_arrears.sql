-- Ledger rows that payouts, settling the oldest work first, do not cover in full.
WITH led AS (SELECT DISTINCT ON (id) * FROM work_records),
s AS (SELECT employee_id, greatest(sum(CASE type WHEN 'bonus' THEN -amount ELSE amount END), 0) AS settled FROM payments GROUP BY employee_id),
r AS (SELECT employee_id, id, batch_id, created_at, total_amount,
             sum(total_amount) OVER (PARTITION BY employee_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS earned
      FROM led WHERE total_amount > 0 AND employee_id IN (SELECT id FROM employees))
SELECT r.* EXCLUDE (earned), CAST(least(earned - coalesce(settled, 0), total_amount) AS DECIMAL(38,2)) AS unpaid
FROM r LEFT JOIN s USING (employee_id) WHERE earned > coalesce(settled, 0)
