"""DataFrame-to-DataFrame operators; the same definitions serve batch and streaming."""
