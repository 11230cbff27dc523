"""Predictive models, each trained only on data before a cutoff and evaluated on later data."""
