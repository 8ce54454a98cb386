"""Regression models for coefficient estimation and interpretation."""
