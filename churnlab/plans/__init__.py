"""Composed runs: the staged retention batch and one job per published query."""
