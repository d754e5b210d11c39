"""Seeding, importing and editing meters, and saving prices."""
