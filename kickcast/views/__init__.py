"""SQL catalog views over the warehouse tables and the model's intermediate steps."""
