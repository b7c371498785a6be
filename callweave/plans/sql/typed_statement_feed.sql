-- The delivered lines of statements, typed. Integers are cut from the raw text to stay exact.
WITH objects AS (
    SELECT line_no, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS body
    FROM statement_feed
), numbered AS (
    SELECT *, [
        try_cast(regexp_extract(body, '"' || field || '"\s*:\s*"?(-?\d+)(\.\d+)?"?\s*[,}]', 1) AS BIGINT)
        FOR field IN [
            'companyid', 'keydevid', 'transcriptid', 'c_componentorder', 'c_transcriptcomponentid',
            'c_transcriptpersonid'
        ]
    ] AS integers
    FROM objects
), usable AS (
    SELECT line_no, integers[1] AS companyid, integers[2] AS keydevid, integers[3] AS transcriptid,
        try_cast(integers[4] AS INT) AS c_componentorder, integers[5] AS c_transcriptcomponentid,
        integers[6] AS c_transcriptpersonid, body ->> 'transcriptpersonname' AS transcriptpersonname,
        body ->> 'speakertypename' AS speakertypename, body ->> 'componenttext' AS componenttext
    FROM numbered
    WHERE integers[5] IS NOT NULL
)
SELECT line_no, c_transcriptcomponentid IS NOT NULL AS valid, usable.* EXCLUDE (line_no)
FROM statement_feed LEFT JOIN usable USING (line_no)
