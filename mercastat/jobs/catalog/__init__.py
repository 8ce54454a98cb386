"""Product catalog jobs: similarity, market basket analysis and complaint analysis."""
