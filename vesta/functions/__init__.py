"""Column expressions shared by the jobs. Everything here builds a pyspark Column."""
