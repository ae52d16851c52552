"""DataFrame-to-DataFrame operators on call records."""
