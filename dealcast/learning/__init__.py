"""Model training, validation and tuning. All training runs as distributed Spark jobs."""
