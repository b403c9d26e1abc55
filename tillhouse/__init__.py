"""A multi-tenant retail data warehouse built on Spark."""
