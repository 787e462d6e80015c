"""Activity, value-locked and network analytics for agents (smart contracts) on a payment ledger."""

__version__ = "0.1.0"
