"""DataFrame-to-DataFrame transformations, independent of where results are stored."""
