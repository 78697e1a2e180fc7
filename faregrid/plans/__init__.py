"""Models, marts, analyses, audits, checks and the daily refresh, composed from the operators."""
