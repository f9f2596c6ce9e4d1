"""DataFrame transformations used as the steps of a migration."""
