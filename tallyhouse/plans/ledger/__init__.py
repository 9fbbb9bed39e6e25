"""Account ledger with deposits and balance-checked withdrawals."""
