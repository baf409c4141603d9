"""Built-in reports over a directory of tables.

Every public function takes ``(spark, data_dir)``, passes the source tables to a transform, model or
streaming job, and returns the result. Any intermediate output goes to a new directory under
``spark.checkpoint.dir``. A constant named ``<REPORT>_SQL`` holds the equivalent DuckDB SQL query.
"""
