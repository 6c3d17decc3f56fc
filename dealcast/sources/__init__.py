"""Input table readers, CSV import and export, and storage for job outputs."""
