"""Column expressions shared by all jobs. They use only Spark built-ins and run in the JVM."""
