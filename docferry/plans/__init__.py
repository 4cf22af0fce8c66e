"""Validation rules, execution and bulk auditing for job definitions."""
