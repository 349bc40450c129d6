"""Column expressions for catalog values. All of them run inside the JVM."""
