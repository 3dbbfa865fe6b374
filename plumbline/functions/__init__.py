"""Column expressions. They run in the JVM, start no job and work on streams as on tables."""
