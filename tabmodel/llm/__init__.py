"""Operations of a training-data pipeline over tables of documents.

Each module holds one operation as functions from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables.  Nothing outside this package
imports it.
"""
