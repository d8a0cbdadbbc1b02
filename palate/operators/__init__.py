"""DataFrame-to-DataFrame operators: selection, cleaning, weighting, similarity."""
