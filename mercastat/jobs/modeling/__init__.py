"""Predictive model training, validation, calibration and explainability."""
