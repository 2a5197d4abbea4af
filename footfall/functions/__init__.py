"""Column expressions for text, JSON and time. All of them run inside the JVM."""
