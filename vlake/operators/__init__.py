"""DataFrame operators of the versioned repository."""
