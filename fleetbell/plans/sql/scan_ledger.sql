SELECT DISTINCT * FROM ledger
