"""DataFrame -> DataFrame operators over the archive's tables."""
