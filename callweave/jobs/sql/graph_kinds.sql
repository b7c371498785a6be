-- The node labels and edge types.
SELECT 'node' AS layer, unnest(['Company', 'Country', 'Industry', 'ECC', 'Participant', 'Statement']) AS kind
UNION ALL
SELECT 'edge', unnest(['IN_COUNTRY', 'IN_INDUSTRY', 'ARRANGED', 'PARTICIPATED_IN', 'WAS_GIVEN_AT'])
