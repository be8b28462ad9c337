"""Composite builds: silver, the gold star, marts and the dashboard base."""
