-- Class of every distinct account label.
SELECT DISTINCT account, account_type FROM ledger
