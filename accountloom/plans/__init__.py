"""Pipelines that span several subject areas: the full refresh and the readiness gate."""
