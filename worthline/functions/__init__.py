"""Column expression helpers. Each takes and returns Columns and is evaluated in the JVM."""
