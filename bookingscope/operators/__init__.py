"""DataFrame-to-DataFrame operators behind every report."""
