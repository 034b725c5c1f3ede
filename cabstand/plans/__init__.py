"""Batch jobs that load and maintain the lake, the warehouse and the analysts' database."""
