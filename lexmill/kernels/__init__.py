"""NumPy kernels that run inside Spark tasks, for operations with no built-in Spark expression."""
