"""DataFrame-to-DataFrame operators: bars, sessions, signals, the trade ledger,
positions, orders, the legacy long-only rules and price sampling."""
