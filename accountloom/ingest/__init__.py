"""Ingestion and validation of CRM extracts, uploads and feeds, plus downstream exports."""
