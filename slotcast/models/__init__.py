"""Forecast models: gradient-boosted tree ensembles and the baselines they are compared against."""
