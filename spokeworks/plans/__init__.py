"""Batch jobs for loading, enrichment, settlement and table maintenance."""
