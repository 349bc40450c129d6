"""Archived CSV and JSON Lines deliveries whose schema varies from file to file."""
