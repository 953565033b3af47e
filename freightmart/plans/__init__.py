"""Multi-step jobs that maintain a persisted warehouse: build, merge, reconcile and export."""
