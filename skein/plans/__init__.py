"""Jobs: each function takes a session and the folder holding the stored
tables (``<name>.parquet``), reads what it needs with column pruning, and
returns the result as a DataFrame.  Jobs that maintain tables write them under
the session's shared folder (``spark.checkpoint.dir``) or a folder passed in.
"""
