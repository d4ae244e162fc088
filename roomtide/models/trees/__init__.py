"""Poisson boosted trees: features, training, scoring and attribution."""
