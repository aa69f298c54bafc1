"""Analytical reports on the star schema."""
