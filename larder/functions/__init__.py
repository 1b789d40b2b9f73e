"""Column expression helpers. They take column names and are evaluated in the JVM."""
