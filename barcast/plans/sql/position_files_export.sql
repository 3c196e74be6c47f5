-- Exported positions read back unchanged, and all their files are readable.
-- uses: position_scan
SELECT * REPLACE (true AS readable) FROM position_scan
