-- Active employees with balances, numbered by name in code-point order, ties by id.
WITH led AS (SELECT DISTINCT ON (id) id, employee_id, total_amount FROM work_records),
acc AS (SELECT employee_id, sum(total_amount) AS accrued FROM led GROUP BY employee_id),
pay AS (SELECT employee_id,
               sum(CASE WHEN type IN ('salary', 'advance') THEN amount END) AS paid,
               sum(CASE WHEN type = 'bonus' THEN amount END) AS bonus,
               sum(CASE WHEN type = 'penalty' THEN amount END) AS penalty
        FROM payments GROUP BY employee_id),
b AS (
  SELECT e.id AS employee_id, e.full_name, e.phone, e.role,
         CAST(coalesce(acc.accrued, 0) AS DECIMAL(38,2)) AS accrued,
         CAST(coalesce(pay.paid, 0) AS DECIMAL(38,2)) AS paid,
         CAST(coalesce(pay.bonus, 0) AS DECIMAL(38,2)) AS bonus,
         CAST(coalesce(pay.penalty, 0) AS DECIMAL(38,2)) AS penalty,
         CAST(coalesce(acc.accrued, 0) + coalesce(pay.bonus, 0) - coalesce(pay.penalty, 0)
              - coalesce(pay.paid, 0) AS DECIMAL(38,2)) AS balance
  FROM employees e
  LEFT JOIN acc ON acc.employee_id = e.id
  LEFT JOIN pay ON pay.employee_id = e.id
  WHERE e.status = 'active')
SELECT *, CAST(row_number() OVER (ORDER BY full_name COLLATE "C", employee_id) AS INTEGER) AS pos FROM b
