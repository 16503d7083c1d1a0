"""DataFrame-to-DataFrame operators of the landing job and its analyses."""
