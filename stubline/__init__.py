"""PySpark loads, business rules and reports for event-ticketing data.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is a
directory of Parquet extracts or a :class:`~stubline.sources.tables.Tables`.
"""

__version__ = "0.1.0"
