"""DataFrame transformations for workforce snapshots."""
