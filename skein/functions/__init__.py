"""Column expressions shared by the jobs; all built from JVM-side functions."""
