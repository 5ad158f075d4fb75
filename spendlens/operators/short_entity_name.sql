-- Display name of every distinct institution.
SELECT DISTINCT institution, replace(replace(institution, 'Prefeitura Municipal de ', ''), ' - ', '/') AS short_name
FROM expense_lines
