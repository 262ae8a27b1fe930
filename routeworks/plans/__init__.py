"""Jobs that compose operators into named output tables.

A job is a plain function that returns a `Report`, a mapping from table names to DataFrames, which
`reports.publish` writes. The CLI exposes every job and derives its options from the
function's parameters.
"""
