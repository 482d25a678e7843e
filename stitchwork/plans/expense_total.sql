-- Total and count of all expenses.
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total, count(*) AS n FROM expenses
