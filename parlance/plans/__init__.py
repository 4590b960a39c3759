"""Reports and derived tables, each a function of input DataFrames."""
