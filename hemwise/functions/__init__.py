"""Column expressions for text, measurements and JSON. All of them run inside the JVM."""
