"""Inputs and outputs: landed pages, reference tables, CSV and Parquet feeds."""
