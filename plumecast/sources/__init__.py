"""Landing zone payload readers and job output tables."""
