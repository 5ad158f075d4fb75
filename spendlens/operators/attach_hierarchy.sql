-- Class, function code and names of every distinct account.
SELECT DISTINCT account, account_type, function_code, function_name, subfunction_name FROM ledger
