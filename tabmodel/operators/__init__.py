"""DataFrame operators of a model build: columns, profiling, preparation,
ranking, metrics, selection, importance and training."""
