"""A card-transaction warehouse and fraud report on PySpark."""

__version__ = "0.1.0"
