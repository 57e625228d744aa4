"""Caseload jobs: the cohort, the defendant spine, its attributes, the wide table and reports."""
