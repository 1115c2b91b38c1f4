"""Composite jobs: the dataset build, its exports and refreshes."""
