"""End-to-end jobs and the named queries over a warehouse folder."""
