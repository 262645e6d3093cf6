"""Column expressions used across the jobs. All run inside Spark's JVM."""
