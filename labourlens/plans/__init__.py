"""The jobs transform and every analysis, report and check over its tables."""
