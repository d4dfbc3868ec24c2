"""End-to-end batch jobs. Each takes inputs and output paths, writes its results and reports the outcome."""
