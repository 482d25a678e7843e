-- Live, active and completed batches.
SELECT count(*) FILTER (WHERE status NOT IN ('archived', 'cancelled')) AS live,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE status = 'completed') AS completed
FROM batches
