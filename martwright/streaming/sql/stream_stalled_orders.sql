WITH used AS (SELECT * FROM order_updates WHERE order_id IS NOT NULL AND changed_at IS NOT NULL)
SELECT order_id, min(changed_at) FILTER (trim(status) = 'pending') AS pending_since,
       min(changed_at) FILTER (trim(status) IN ('shipped', 'delivered', 'cancelled')) AS moved_at
FROM used
GROUP BY order_id
HAVING pending_since + INTERVAL 72 HOURS < (SELECT max(changed_at) FROM used)
   AND (moved_at IS NULL OR moved_at > pending_since + INTERVAL 72 HOURS)
