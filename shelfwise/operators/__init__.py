"""DataFrame -> DataFrame operators of catalog profiling and validation."""
