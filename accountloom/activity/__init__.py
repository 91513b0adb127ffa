"""Sessions, usage metrics, reach and feed health, computed from raw activity events."""
