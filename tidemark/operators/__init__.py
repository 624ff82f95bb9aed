"""DataFrame -> DataFrame operators for keyed, versioned tables."""
