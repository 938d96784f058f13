"""Table-level operators: day and stage filters, counting and shares, the
skew-safe session-profile join, as-of lookup, and connected components."""
