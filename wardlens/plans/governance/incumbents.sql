-- Each task's release that was selected last.
SELECT * FROM model_releases
WHERE selected_at NOTNULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY selected_at DESC, release_id DESC) = 1
