"""Typed readers for tables, message-queue landings, files and generated data."""
