"""Column expressions used across jobs (paths, ids, checksums, masking)."""
