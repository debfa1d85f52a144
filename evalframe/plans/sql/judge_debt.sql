SELECT * FROM ${minute_ledger}
