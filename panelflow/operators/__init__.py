"""DataFrame -> DataFrame operators over events, reads, sessions and topic records."""
