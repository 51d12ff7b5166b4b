"""Validate, route and analyse the messages that clinics and pharmacies exchange, on Spark."""

__version__ = "0.1.0"
