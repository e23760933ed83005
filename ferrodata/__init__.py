"""ferrodata: Spark jobs for rail logger telemetry and protected text search.

The package is a set of DataFrame-to-DataFrame transforms plus thin job
functions that read input tables from a folder, run the transforms and,
where the job stores something, write it to a folder the caller names.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
