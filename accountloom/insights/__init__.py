"""Account intelligence: briefings, rankings and recommended actions for sales and support."""
