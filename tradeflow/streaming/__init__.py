"""Continuous versions of the curation and analytic jobs."""
