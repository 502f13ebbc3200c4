"""End-to-end batch jobs over the project's tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``{data_dir}/{table}.parquet`` and returns a DataFrame.  Jobs that publish
output write it under the shared folder (``spark.checkpoint.dir``) and return
the written rows.
"""
