"""Scans and sinks: payment tables, the merged payment view, the time split view and request bodies."""
