"""Graph analytics on developers and tags."""
