"""Ready-made jobs.  Each takes a SparkSession and the folder holding the input
tables (devices, wire_lines, payloads, prior_flags, drill_requests,
marketing_lines) and returns a DataFrame."""
