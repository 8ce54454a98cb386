"""Causal inference jobs for experimental and observational data."""
