"""DataFrame operators: ordering, splits, joins, encoders, profiles, metrics, bootstrap, trees, training."""
