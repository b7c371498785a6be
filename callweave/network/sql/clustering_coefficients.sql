-- The triangles around each person.
-- uses: co_participations
WITH arcs AS (
    SELECT unnest([person_a, person_b]) AS person_id, unnest([person_b, person_a]) AS other FROM co_participations
), closed AS (
    SELECT person_id, count(*) AS found
    FROM arcs one
    JOIN arcs two USING (person_id)
    JOIN co_participations ON person_a = one.other AND person_b = two.other
    GROUP BY ALL
)
SELECT person_id, neighbours, coalesce(found, 0) AS triangles,
    coalesce(2 * found / (neighbours * (neighbours - 1)), 0) AS clustering
FROM (SELECT person_id, count(*) AS neighbours FROM arcs GROUP BY ALL) LEFT JOIN closed USING (person_id)
