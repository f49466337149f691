"""DataFrame-to-DataFrame operators over measurement points."""
