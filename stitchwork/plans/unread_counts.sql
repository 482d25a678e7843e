-- Unread messages per active employee: addressed to them, or to their role with no person set.
SELECT e.id AS employee_id,
       (SELECT count(*) FROM notifications n WHERE NOT n.is_read
          AND (n.recipient_id = e.id OR (n.recipient_id IS NULL AND n.recipient_role = e.role))) AS unread
FROM employees e WHERE e.status = 'active'
