-- The quarantine without the rows' original cells.
-- uses: load_outcomes
SELECT * FROM load_outcomes WHERE reason NOTNULL
