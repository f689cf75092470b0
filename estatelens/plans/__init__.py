"""Jobs that read the crawler's tables from a folder and return result DataFrames.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``.
"""
