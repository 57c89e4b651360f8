"""DataFrame transformations for graphs, candidate generation, scoring, ranking and evaluation."""
