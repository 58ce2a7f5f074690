"""Ingestion and analysis of public pay disclosures."""
