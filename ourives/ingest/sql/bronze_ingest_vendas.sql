WITH {{parsed_files}}
SELECT * EXCLUDE (rewritten) FROM parsed_vendas WHERE NOT rewritten
