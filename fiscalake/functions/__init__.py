"""Column expressions for money, text and raw bytes. All of them run in the JVM."""
