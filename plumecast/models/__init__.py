"""Fitting, storing, explaining and comparing forecast models."""
