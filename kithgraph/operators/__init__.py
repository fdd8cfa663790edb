"""Graph algorithms and table operators that work on DataFrames, independent of the data source."""
