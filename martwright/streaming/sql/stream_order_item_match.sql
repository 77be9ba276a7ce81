WITH timely_orders AS (SELECT DISTINCT * FROM order_updates WHERE exported_at <= changed_at + INTERVAL 24 HOURS),
timely_items AS (SELECT DISTINCT * FROM order_item_updates WHERE exported_at <= changed_at + INTERVAL 24 HOURS)
SELECT o.update_id, o.order_id, o.total_amount, count(i.update_id) AS matched_updates,
       coalesce(sum(i.quantity::BIGINT * i.unit_price), 0) AS matched_amount,
       matched_updates > 0 AND matched_amount IS NOT DISTINCT FROM o.total_amount AS balanced
FROM timely_orders o
LEFT JOIN timely_items i ON i.order_id = o.order_id AND i.is_deleted IS NOT TRUE
      AND i.changed_at BETWEEN o.changed_at - INTERVAL 1 HOUR AND o.changed_at + INTERVAL 1 HOUR
WHERE o.order_id IS NOT NULL AND trim(o.status) = 'pending'
GROUP BY o.update_id, o.order_id, o.total_amount
