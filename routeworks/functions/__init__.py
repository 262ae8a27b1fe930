"""Building blocks shared by the operators: SQL expressions and skew-safe DataFrame patterns."""
