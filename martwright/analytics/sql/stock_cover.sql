WITH demand AS (
    SELECT product_id, stock, coalesce(sum(quantity) FILTER (status = 'pending'), 0)::BIGINT AS pending_units,
           coalesce(sum(quantity) FILTER (DATE '2025-12-31' - order_date BETWEEN 0 AND 89), 0)::BIGINT AS units_90d
    FROM raw_products LEFT JOIN {sales} USING (product_id)
    GROUP BY ALL
)
SELECT *, if(stock IS NOT NULL AND units_90d > 0, 90 * greatest(stock - pending_units, 0) / units_90d, NULL)
              AS days_of_cover,
       pending_units > stock AS oversold
FROM demand
