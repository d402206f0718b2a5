"""Multi-step plans: the scheduled refresh, manual builds, replays and the query jobs."""
