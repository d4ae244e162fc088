"""Plans that compose the operators into one lazily built set of tables per run type."""
