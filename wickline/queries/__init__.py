"""Predefined jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a read-only dataset directory (see ``wickline.sources.datasets``). Batch jobs that
write tables persist them in the warehouse at ``root`` for later runs. If ``root`` is omitted, a
new warehouse is created under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used by the tests.
"""
