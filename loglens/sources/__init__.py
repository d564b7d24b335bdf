"""Inputs: message-log tables and streams, the offset ledger, delimited employee exports."""
