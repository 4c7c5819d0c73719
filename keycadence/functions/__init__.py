"""Column expressions for timestamps, keys and typing metrics. All run natively in the JVM."""
