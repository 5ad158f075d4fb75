-- The ledger as written and read back: every ledger row.
SELECT * FROM ledger
