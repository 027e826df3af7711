"""DataFrame-to-DataFrame transformations that write only intermediate results."""
