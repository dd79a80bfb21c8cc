"""Jobs: each reads a folder of tables and returns its result DataFrame.

A job function takes ``(spark, tables_dir)`` and, where it must persist
results, an optional ``out_dir``; without one it writes under the shared
folder named by ``spark.checkpoint.dir``.
"""
