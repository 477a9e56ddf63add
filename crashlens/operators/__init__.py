"""DataFrame-to-DataFrame operators over crash tables."""
