"""Lock contention analysis: metadata locks, row-lock wait chains, deadlocks and incident root causes."""
