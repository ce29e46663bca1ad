"""Lazy DataFrame operators: rule matching, rating, change detection, audits, reports."""
