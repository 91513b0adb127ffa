"""The canonical model: its specs, the mapping from raw tables, and standardised CRM fields."""
