"""Column expressions for text, paths, JSON and business values. All of them run in the JVM."""
