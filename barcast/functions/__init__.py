"""Column expressions. All of them run in the JVM and represent missing values as null, not NaN."""
