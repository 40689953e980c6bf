"""DataFrame transformations that turn definitions and raw answers into published tables."""
