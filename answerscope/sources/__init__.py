"""Landed inputs, warehouse tables and CSV files."""
