SELECT DISTINCT market FROM chan WHERE market IS NOT NULL
