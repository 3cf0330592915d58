"""Preparation of text, conversation and vector tables for training language models."""
