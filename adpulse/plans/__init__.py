"""Jobs over whole tables: each takes `(spark, root)` and returns a DataFrame.

`root` is a folder holding one Parquet dataset per input table.
"""
