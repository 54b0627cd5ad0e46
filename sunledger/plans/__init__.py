"""Jobs and reports exposed as functions of ``(spark, data_dir)`` over a fleet snapshot.

A snapshot is a folder with one Parquet table per name in :data:`snapshot.TABLES`. Reports read it
directly. Jobs and streams run against a copy in a :class:`snapshot.Sandbox`, so the snapshot is
never modified. The ``sql`` folder holds reference SQL queries for most results, used by the tests.
"""
