"""The analyses.  Each is a function ``(spark, source) -> DataFrame``.

``source`` is a folder of Parquet tables, a mapping of table name to
DataFrame, or a ``marketlens.sources.Marketplace``.  Results are lazy; the
caller decides on the action.
"""
