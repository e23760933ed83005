"""End-to-end jobs: read inputs, run transforms, store results."""
