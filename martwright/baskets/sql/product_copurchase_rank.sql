WITH RECURSIVE contents AS {basket_contents},
edges AS (
    SELECT a.product_id AS giver, b.product_id AS taker, count(*) / sum(count(*)) OVER (PARTITION BY giver) AS share
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY giver, taker
), products AS (
    SELECT product_id, count(taker) AS neighbours, count(*) OVER () AS n
    FROM (SELECT DISTINCT product_id FROM contents) LEFT JOIN edges ON product_id = giver
    GROUP BY product_id
), scores(step, product_id, score, n) AS (
    SELECT 0, product_id, 1 / n, n FROM products
    UNION ALL
    SELECT step + 1, coalesce(taker, product_id),
           0.15 / n + 0.85 * (coalesce(sum(score * share), 0) + sum(sum(if(taker IS NULL, score, 0))) OVER () / n), n
    FROM scores LEFT JOIN edges ON product_id = giver
    WHERE step < 10
    GROUP BY step, coalesce(taker, product_id), n
)
SELECT product_id, neighbours, score FROM scores JOIN products USING (product_id) WHERE step = 10
