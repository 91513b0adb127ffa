"""Cohorts, samples and linked synthetic data at any scale, all reproducible from a seed."""
