"""Prepare training data from a web corpus: filtering, scoring, deduplication and tokenisation.

Each module defines one DataFrame operator; `queries` applies them to a directory of tables.
Nothing else in flowtally depends on this subpackage.
"""
