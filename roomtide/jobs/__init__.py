"""Jobs that write output files and serve as scheduler entry points."""
