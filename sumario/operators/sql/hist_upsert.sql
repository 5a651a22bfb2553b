-- One row per (db, histid) with all columns; copies are identical.
SELECT DISTINCT db, histid, causid, juzgid, tiesid, estaid, febo, fepf, fefi, obse FROM hist
