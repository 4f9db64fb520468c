-- Each job's ledger entry with the greatest id.
SELECT * FROM job_ledger
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY entry_id DESC) = 1
