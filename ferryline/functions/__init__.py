"""Column expressions for ids, names, paths, timestamps and content. All run inside the JVM."""
