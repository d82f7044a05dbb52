"""DataFrame transformations for the load and report jobs."""
