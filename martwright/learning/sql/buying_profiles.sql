-- The customers that customer_segments groups.
SELECT customer_id, recency_days, total_orders, revenue FROM {customer_rfm_scores}
