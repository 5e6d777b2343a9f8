"""Production model governance: recall alerts, incidents and promotion approval."""
