"""Multi-step DataFrame operators used by several jobs."""
