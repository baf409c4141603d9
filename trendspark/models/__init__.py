"""Models that are trained and applied as Spark jobs."""
