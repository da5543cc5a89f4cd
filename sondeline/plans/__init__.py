"""End-to-end jobs over a data directory. Each is a function ``job(spark, data_dir, **parameters)``.

Every job returns a DataFrame. Jobs that write tables put them under ``output``, which defaults to a new
directory under ``spark.checkpoint.dir``; the data directory is never modified. Jobs that can be expressed in
plain SQL have a DuckDB reference query of the same name next to their code, and the tests compare the results.
"""
