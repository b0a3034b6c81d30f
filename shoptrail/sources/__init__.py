"""Input schemas, table readers, and storage for job outputs."""
