"""DataFrame operators of the workload, grouped by modelling pattern."""
