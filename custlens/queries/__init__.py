"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The queries use the fixed settings of the standard analysis, such as the as-of time and target
market. Those that run a full job write its outputs to a new scratch directory; call the job in
:mod:`custlens.plans` directly to use custom settings or a different output directory.

Where a query can be expressed in SQL, a constant next to it holds the reference DuckDB SQL, which
runs against views named after the tables. The two share no code, and the tests compare results.
"""
