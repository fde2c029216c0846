"""Column expressions and UDF registration for both batch and streaming DataFrames."""
