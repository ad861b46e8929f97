"""Ready-made queries over a folder of tables, each a function of (spark, folder).

Every function reads the Parquet tables it needs from the folder
(``<folder>/<table>.parquet``), runs one job of the library with the fixed
example parameters below, and returns the result as a DataFrame. Where a
query's result can be stated in SQL, the SQL sits beside it as a constant
named after what it computes; the tests compare the two with DuckDB.
"""
