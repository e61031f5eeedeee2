"""Jobs that chain operators and write their results to an output directory."""
