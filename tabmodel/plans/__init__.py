"""End-to-end jobs over a folder of account tables.

Each job takes a Spark session and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame.  Jobs that train or save models
keep their outputs under the session's checkpoint folder.
"""
