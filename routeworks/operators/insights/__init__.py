"""Plant-wide analyses that show where the master data needs change requests."""
