-- The lookup with the known corrections added.
WITH known AS (
    VALUES ('HOOP', 'VX', 'VEX'), ('HOOP', 'VEXIA', 'VEX'), ('HOOP', 'ZEGRA', 'ZEG'), ('HOOP', 'YHULE', 'YHU')
)
SELECT *, count(*) OVER (PARTITION BY league_slug, book_slug) > 1 AS ambiguous
FROM (
    SELECT DISTINCT *, false AS added FROM slug_fixes
    UNION ALL
    SELECT *, true FROM (FROM known EXCEPT FROM slug_fixes)
)
