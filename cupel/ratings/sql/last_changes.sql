-- Each title's last valid change.
SELECT * FROM (${valid_changes})
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, change_id DESC) = 1
