"""Readers and writers for the landing directory, data lake, warehouse tables, SQL databases and paginated APIs."""
