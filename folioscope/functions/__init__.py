"""Small helpers used inside Spark jobs: HTML tokenizing, JSON props, dates."""
