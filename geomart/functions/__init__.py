"""Column functions. They are composed from Spark's built-ins, so all of them run in the JVM."""
