"""salesmart: a sales warehouse (bronze, silver, gold) and its analytics as PySpark DataFrame jobs."""
