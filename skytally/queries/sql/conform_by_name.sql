SELECT * EXCLUDE (file_size, modified_at, is_accepted) FROM {{_judged_rows}} WHERE is_accepted
