"""Batch jobs over the tables of a ``Catalog``.

Each job takes ``(spark, data_dir)`` and returns its result. Jobs that also write tables accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Terms used in the job docstrings:

* A rating is *usable* if it has both IDs and a value from 0 to 5. Ratings are not deduplicated.
* The *history* is the usable rows of ``ratings``, and the *probes* are the rows of ``probe_ratings``.
* A probe is *known* if it is usable and both its user and its movie appear in the history.
* The *standard model* is the global mean plus the item, user and genres effects, with a penalty of 5.

A job module's companion ``*_sql`` module provides reference implementations in plain DuckDB SQL.
The tests compare their results.
"""
