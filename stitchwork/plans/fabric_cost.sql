-- Fabric cost recomputed: USD = quantity * price, som = unrounded USD * rate, both rounded half up.
SELECT id,
  CAST(round(coalesce(fabric_quantity, 0) * coalesce(fabric_price_usd, 0), 2) AS DECIMAL(14,2)) AS fabric_cost_usd,
  CAST(round(CAST(coalesce(fabric_quantity, 0) * coalesce(fabric_price_usd, 0) AS DECIMAL(30,4))
             * coalesce(usd_rate, 0), 2) AS DECIMAL(14,2)) AS fabric_cost
FROM batches
