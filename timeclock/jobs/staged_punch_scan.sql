-- The staged source's slice of the punches.
SELECT * FROM punches WHERE data_source = 'MSSQL'
