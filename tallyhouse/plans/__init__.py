"""Execution plan utilities: lineage truncation, size-checked broadcasts and concurrent actions."""
