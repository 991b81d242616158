"""TTL-based block list: storage, views, history and traffic impact."""
