SELECT * FROM {{conform_by_name}}
