"""Analysis jobs over the weather, bank campaign and passenger tables.

Every public job is a function of ``(spark, data_dir)`` that reads the
tables it needs from ``data_dir`` and returns a DataFrame.
"""
