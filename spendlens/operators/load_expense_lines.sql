-- The ledger itself.
SELECT * FROM ledger
