"""Column expressions for money, time, Spanish text and JSON, all evaluated in the JVM."""
