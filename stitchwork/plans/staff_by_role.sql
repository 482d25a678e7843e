-- Active headcount per role with role order.
SELECT role, CAST(CASE role WHEN 'admin' THEN 1 WHEN 'technologist' THEN 2 WHEN 'cutter' THEN 3
                  WHEN 'seamstress' THEN 4 WHEN 'ironer' THEN 5 WHEN 'packer' THEN 6 ELSE 0 END AS INTEGER) AS role_pos,
       count(*) AS n
FROM employees WHERE status = 'active' GROUP BY role
