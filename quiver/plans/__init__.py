"""End-to-end jobs of ``(spark, data_dir)``: read the input tables, run the
operators, store what the job stores, and return the result."""
