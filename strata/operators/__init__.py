"""DataFrame operators.  Each takes and returns DataFrames and only builds a
lazy plan; nothing is collected unless the docstring says so."""
