-- Live batches per stage.
SELECT current_stage AS stage, count(*) AS n FROM batches
WHERE status NOT IN ('archived', 'cancelled') GROUP BY current_stage
