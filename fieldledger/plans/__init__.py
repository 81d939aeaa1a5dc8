"""End-to-end jobs that read a directory of input tables, write outputs and return a result.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``.sql`` file
next to each job defines its expected result in DuckDB SQL, and the tests compare the job against it.
"""
