-- The billed encounters.
-- uses: encounters
SELECT * FROM encounters WHERE bill_id NOTNULL
