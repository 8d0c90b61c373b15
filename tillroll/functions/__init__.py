"""Column expressions shared by the jobs: keys, text parsing, cursors, calendar."""
