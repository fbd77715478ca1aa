"""Job definitions. Each job takes a SparkSession and a data directory, and returns a DataFrame.

All other parameters are keyword arguments. Jobs that also write output take ``out_dir``. The ``.sql`` files
next to the jobs are reference queries that the tests compare results against.
"""
