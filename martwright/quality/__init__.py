"""Declarative data quality checks, quality gates, quarantine, reconciliation and audits."""
