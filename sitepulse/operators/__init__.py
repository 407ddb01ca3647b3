"""DataFrame-to-DataFrame jobs over feeds, responses and snapshots."""
