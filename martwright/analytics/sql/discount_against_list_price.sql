WITH listed AS (
    SELECT *, (SELECT e.unit_price FROM product_extracts e
               WHERE e.product_id = s.product_id AND e.extracted_on <= s.order_date
               ORDER BY e.extracted_on DESC LIMIT 1) AS list_price
    FROM {sales} s
)
SELECT category, count(*) FILTER (priced) AS priced_lines, count(*) FILTER (priced IS NOT TRUE) AS unpriced_lines,
       count(*) FILTER (priced AND unit_price < list_price) AS discounted_lines,
       coalesce(sum(quantity::BIGINT * list_price) FILTER (priced), 0) AS list_revenue,
       coalesce(sum(line_total) FILTER (priced), 0) AS paid_revenue
FROM (SELECT *, list_price > 0 AND quantity > 0 AND unit_price > 0 AS priced FROM listed)
GROUP BY category
