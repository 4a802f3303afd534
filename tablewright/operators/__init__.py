"""Relational operators: selection, summaries, key audits, inserts, updates, deletes and event rules."""
