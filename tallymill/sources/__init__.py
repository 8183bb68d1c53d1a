"""Table and file readers, and idempotent output writers."""
