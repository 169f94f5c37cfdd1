"""Build and test the whole warehouse, or a single mart and its upstream dependencies."""
