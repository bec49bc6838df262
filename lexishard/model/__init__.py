"""NumPy computations that each task runs on a block of rows. Spark handles the partitioning."""
