"""Column profiling for inspecting input tables before a run."""
