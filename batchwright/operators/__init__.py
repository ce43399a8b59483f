"""DataFrame-to-DataFrame building blocks: tag profiles, batch state and plan,
selection joins, export rows, distributed row numbering, link upsert and
size-checked broadcasts."""
