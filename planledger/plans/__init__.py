"""End-to-end jobs for loading, table maintenance and publishing. Each is safe to rerun after an interruption."""
