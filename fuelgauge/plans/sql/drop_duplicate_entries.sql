-- One copy of each set of identical entries.
SELECT DISTINCT * FROM fuel_entries
