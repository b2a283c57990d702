"""Jobs over stored tables: each function takes (spark, base_dir) and returns a DataFrame.

`base_dir` is the folder holding one Parquet dataset per table.
"""
