"""DataFrame transformations for playlists, the catalog, scores and tuning logs."""
