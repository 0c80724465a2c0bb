"""Invoice ledger history: balances, settlement, reversals, offsets and lags."""
