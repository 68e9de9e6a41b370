"""Column expressions and per-value helpers. Nothing here shuffles data or starts a job."""
