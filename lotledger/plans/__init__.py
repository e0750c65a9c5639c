"""End-to-end reports, rollups over them, and the runnable jobs."""
