"""DataFrame-to-DataFrame operators shared by the layer builders and reports."""
