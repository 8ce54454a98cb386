"""Customer cohort, segmentation and repurchase analysis."""
