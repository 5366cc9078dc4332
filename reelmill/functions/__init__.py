"""Column functions. All are built from native Spark expressions and run in the JVM."""
