"""Column expressions shared by the operators. Nothing here triggers a Spark job."""
