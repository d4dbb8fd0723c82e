"""Batch jobs. Each one writes its tables, quarantined records and reports through a warehouse transaction."""
