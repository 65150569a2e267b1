"""petstar: retail pet-shop sales analytics on Spark.

Loads denormalised sales (Parquet, CSV deliveries, JDBC), derives a star
schema of six dimensions and one fact table, builds six report marts and
twenty named report views, and runs data-quality checks over all of it.
Every step is a DataFrame plan; Catalyst and AQE choose the physical strategy.
"""

__all__ = ["schemas"]
