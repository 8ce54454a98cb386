"""Data cleaning jobs for missing values, skewed distributions and outliers."""
