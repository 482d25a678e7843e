-- Factory totals: all expenses, all accrued pay, balance owed to active staff.
WITH led AS (SELECT DISTINCT ON (id) id, employee_id, total_amount FROM work_records),
acc AS (SELECT employee_id, sum(total_amount) AS accrued FROM led GROUP BY employee_id),
pay AS (SELECT employee_id,
               sum(CASE WHEN type IN ('salary', 'advance') THEN amount END) AS paid,
               sum(CASE WHEN type = 'bonus' THEN amount END) AS bonus,
               sum(CASE WHEN type = 'penalty' THEN amount END) AS penalty
        FROM payments GROUP BY employee_id)
SELECT
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM expenses) AS total_expenses,
  (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) FROM led) AS total_accrued,
  (SELECT CAST(coalesce(sum(coalesce(acc.accrued, 0) + coalesce(pay.bonus, 0)
                             - coalesce(pay.penalty, 0) - coalesce(pay.paid, 0)), 0) AS DECIMAL(38,2))
   FROM employees e LEFT JOIN acc ON acc.employee_id = e.id LEFT JOIN pay ON pay.employee_id = e.id
   WHERE e.status = 'active') AS total_balance
