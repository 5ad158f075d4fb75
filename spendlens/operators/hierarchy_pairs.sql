-- Distinct (function, subfunction) label pairs of subfunction rows.
SELECT DISTINCT function_name, subfunction_name FROM ledger WHERE account_type = 'subfunction'
