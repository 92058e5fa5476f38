"""Fitted models: per-group NumPy kernels, pyspark.ml wrappers, autoencoders and clustering."""
