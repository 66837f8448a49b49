"""DataFrame transformations. None of them modifies stored data."""
