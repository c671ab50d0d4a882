"""The warehouse models and the analytic jobs, each a function of
``(spark, data_dir)`` or of DataFrames, returning a DataFrame."""
