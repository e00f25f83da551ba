"""Table-level operators: cleaning, profiling, version merging, fork resolution, trend fitting."""
