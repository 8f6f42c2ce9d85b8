"""DataFrame operators: zone queries, request validation and keys, answers, expiry labels, metrics."""
