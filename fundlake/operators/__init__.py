"""DataFrame -> DataFrame operators of the lake, grouped by subject."""
