"""The cap ledger and the reports derived from it."""
