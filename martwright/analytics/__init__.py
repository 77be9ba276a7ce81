"""Reports on revenue, products, customers and fulfilment. `sales` always means revenue-generating order lines."""
