"""Batch and streaming jobs that monitor a deployed model and business metrics."""
