"""Column-level functions: guarded casts, date parsing and CSV field handling, all JVM-side."""
