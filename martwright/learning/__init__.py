"""Models trained on the shop's data. Each is stored as plain warehouse tables and uses joins for inference."""
