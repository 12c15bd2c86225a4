-- The map as one row per name, side and signal.
SELECT name, 'X' AS io, x AS signal FROM signal_map WHERE x IS NOT NULL
UNION ALL
SELECT name, 'Y' AS io, y AS signal FROM signal_map WHERE y IS NOT NULL
