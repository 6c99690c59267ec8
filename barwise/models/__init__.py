"""Small NumPy model kernels fitted inside grouped Spark tasks."""
