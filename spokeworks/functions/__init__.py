"""Column expressions for timestamps, amounts, tariffs and strings. All of them run inside the JVM."""
