"""DataFrame-to-DataFrame transformations over trip tables."""
