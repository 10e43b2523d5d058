"""Row-level column expressions used by the feature steps."""
