"""Column helpers built from native Spark expressions, so they run entirely in the JVM."""
