"""DataFrame transformations that can be chained with ``transform`` and never modify a table."""
