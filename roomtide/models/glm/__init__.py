"""Poisson and negative-binomial regressions of demand on log prices."""
