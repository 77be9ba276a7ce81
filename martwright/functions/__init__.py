"""Column expressions shared by the models and jobs. All use built-in Spark functions and run in the JVM."""
