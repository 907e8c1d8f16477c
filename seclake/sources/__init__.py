"""Inputs and outputs: landed tables, the object listing, raw CSV files,
processed tables and exported reports."""
