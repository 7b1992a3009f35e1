"""DataFrame -> DataFrame operators; none of them collects rows or creates a session."""
