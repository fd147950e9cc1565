"""Column expressions. Each takes column names or SQL snippets and is evaluated entirely in the JVM."""
