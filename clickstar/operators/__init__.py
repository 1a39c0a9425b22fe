"""DataFrame-to-DataFrame operators of the load and of the reports."""
