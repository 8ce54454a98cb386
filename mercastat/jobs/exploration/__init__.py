"""Exploratory analysis of key metrics: distributions and correlations."""
