-- Remaining pieces, exact half-up percent, open flag and remaining value per task.
SELECT id, planned_quantity - completed_quantity AS remaining,
       CASE WHEN planned_quantity > 0 THEN CAST((200 * CAST(completed_quantity AS BIGINT) + planned_quantity)
            // (2 * planned_quantity) AS INTEGER) END AS percent_done,
       status IN ('pending', 'in_progress') AS is_open,
       CAST((planned_quantity - completed_quantity) * rate_per_unit AS DECIMAL(38,2)) AS remaining_value
FROM tasks
