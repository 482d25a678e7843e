WITH moves AS (
  SELECT employee_id, CAST(date_trunc('month', created_at) AS DATE) AS month, total_amount AS amount, 'work' AS type
  FROM (SELECT DISTINCT ON (id) * FROM work_records)
  UNION ALL
  SELECT employee_id, CAST(date_trunc('month', date) AS DATE), amount, type FROM payments),
months AS (
  SELECT employee_id, month, coalesce(sum(amount) FILTER (type = 'work'), 0) AS accrued,
         coalesce(sum(amount) FILTER (type IN ('salary', 'advance')), 0) AS paid,
         coalesce(sum(amount) FILTER (type = 'bonus'), 0) AS bonus,
         coalesce(sum(amount) FILTER (type = 'penalty'), 0) AS penalty
  FROM moves WHERE employee_id IN (SELECT id FROM employees) GROUP BY employee_id, month),
running AS (SELECT *, sum(accrued + bonus - penalty - paid) OVER (PARTITION BY employee_id ORDER BY month) AS closing FROM months)
SELECT employee_id, month, closing - (accrued + bonus - penalty - paid) AS opening, accrued, paid, bonus, penalty, closing
FROM running
