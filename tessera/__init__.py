"""tessera: warehouse-modelling and web-analytics patterns as Spark DataFrame jobs.

Each pattern is a function from DataFrames to a DataFrame (``tessera.operators``)
or from Columns to a Column (``tessera.functions``). Ready-made jobs that read a
folder of Parquet tables and run one pattern end to end live in ``tessera.plans``.
"""

__version__ = "0.1.0"
