"""Programming-language trends in repositories and commits."""
