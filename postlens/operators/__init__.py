"""DataFrame operators over posts, catalog, photo and fingerprint tables."""
