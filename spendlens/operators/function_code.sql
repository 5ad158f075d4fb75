-- Function code of every distinct account label.
SELECT DISTINCT account, function_code FROM ledger
