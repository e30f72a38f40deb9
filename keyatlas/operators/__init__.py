"""DataFrame transformations for profiling and discovery."""
