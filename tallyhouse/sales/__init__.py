"""Reporting on point-of-sale line items."""
