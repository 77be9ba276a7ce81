WITH contents AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM {basket_contents})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) / a.holding AS confidence_a_to_b, count(*) / b.holding AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.holding * b.holding) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 3
