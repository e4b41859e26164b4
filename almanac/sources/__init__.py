"""Table readers and writers, request planning and the archive fetch."""
