"""DataFrame transformations that size, build, probe, merge, inspect and audit Bloom filters."""
