"""DataFrame-to-DataFrame operators over the operational tables."""
