"""Models trained on the order history. All computation that scales with data size runs in Spark."""
