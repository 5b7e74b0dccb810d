"""Entry points for every job and report, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a store or a directory of tables (see :mod:`tillhouse.sources.dataset`) and is never modified.
Plans that write output use a new workspace under the session's checkpoint directory and return the data
read back from it. ``sql`` contains the equivalent DuckDB queries.
"""
