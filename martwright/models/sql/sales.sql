SELECT * FROM {int_orders_enriched} WHERE status <> 'cancelled'
