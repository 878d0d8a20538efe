"""Predefined queries over a warehouse directory. Each is a function of `(spark, data_dir)`.

Queries write their tables or reports to a new directory under `spark.checkpoint.dir`. Those that
persist tables between runs also take a `folder` to resume from. The `*_sql` modules provide brute-force
reference implementations in DuckDB SQL, and the tests compare the results.
"""
