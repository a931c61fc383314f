"""E-commerce analyses expressed as DataFrame plans.

Transformations take and return DataFrames and hold the business logic, which the streaming jobs
share. Functions that take ``(spark, data_dir)`` run a transformation on a directory of tables.
"""
