"""Loading, flattening, storing and querying crawled code-hosting profiles."""
