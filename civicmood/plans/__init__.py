"""Multi-step jobs: collection runs, dashboard refreshes, and the named queries."""
