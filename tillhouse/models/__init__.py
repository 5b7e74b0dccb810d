"""Predictive models built on the silver tables. Each is trained only on rows before its cutoff date."""
