"""DataFrame-to-DataFrame operators over the decoded feed, the catalogue, runs and the trace."""
