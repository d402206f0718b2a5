"""DataFrame-to-DataFrame operators: typing, deduplication, marts, checks, control."""
