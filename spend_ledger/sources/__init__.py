"""Readers and writers for inbox files, cash service responses, CSV files, web services and the table store."""
