"""Jobs: landing, star publishing and the named queries over a data directory."""
