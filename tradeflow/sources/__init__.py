"""Readers that turn delivered source lines into raw text fields."""
