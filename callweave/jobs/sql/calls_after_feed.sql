-- The call master after the delivered extract is added.
-- uses: calls, first_feed_calls
SELECT *, NULL::BIGINT AS feed_row_no FROM calls
UNION ALL
SELECT * FROM first_feed_calls ANTI JOIN calls USING (keydevid)
