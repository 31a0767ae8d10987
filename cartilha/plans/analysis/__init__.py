"""Analyses on top of the cleaned layer: territory, inequality, targets and uncertainty."""
