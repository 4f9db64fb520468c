"""Column expressions. All but the matrix inverse are built-ins that run in the JVM."""
