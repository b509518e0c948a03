"""Column expressions used by the jobs. All run inside the JVM."""
