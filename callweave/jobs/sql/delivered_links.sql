-- The calls that delivered statements name, once the delivered calls have followed them.
-- uses: typed_statement_feed, calls, calls_after_feed
SELECT keydevid, count(DISTINCT c_transcriptcomponentid) AS statements,
    if(keydevid IN (SELECT keydevid FROM calls), 0, statements) AS waited,
    if(keydevid IN (SELECT keydevid FROM calls_after_feed), statements, 0) AS linked
FROM typed_statement_feed
WHERE valid AND keydevid IS NOT NULL
GROUP BY keydevid
