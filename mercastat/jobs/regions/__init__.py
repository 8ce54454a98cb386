"""Regional analysis by state and shipping distance."""
