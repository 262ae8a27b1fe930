"""Checks that validate a request sheet against master data. Each returns `row_id` and its result columns."""
