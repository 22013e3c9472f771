"""Predefined plans that run the library's jobs over a directory of stored datasets.

Every plan is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Where
the result can be expressed in SQL, a DuckDB reference query over the same datasets is defined next
to the plan, and the tests compare the two.
"""
