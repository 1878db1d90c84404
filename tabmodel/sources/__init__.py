"""Inputs and outputs: table and file readers, model and report stores."""

from tabmodel.sources.readers import (
    BoundDatasets,
    delimited_schema,
    describe_columns,
    load_datasets,
    read_delimited,
    read_parquet_table,
    read_table,
    read_variable_list,
    resolve_source,
    table_path,
)

__all__ = [
    "BoundDatasets",
    "delimited_schema",
    "describe_columns",
    "load_datasets",
    "read_delimited",
    "read_parquet_table",
    "read_table",
    "read_variable_list",
    "resolve_source",
    "table_path",
]
