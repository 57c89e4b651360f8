"""Machine learning models trained on graph structure and observed links."""
