"""End-to-end jobs and named queries over a folder of input tables.

Every query function takes ``(spark, data_dir)`` and returns a DataFrame;
``data_dir`` holds one Parquet file per table (``log_lines.parquet``,
``stop_words.parquet``, ``point_rows.parquet`` ...).
"""
