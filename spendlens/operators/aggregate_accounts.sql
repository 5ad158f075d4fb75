-- Account labels classed as aggregates, with their number.
SELECT account, (SELECT count(DISTINCT account) FROM ledger WHERE account_type = 'aggregate') AS n_labels
FROM (SELECT DISTINCT account FROM ledger WHERE account_type = 'aggregate')
