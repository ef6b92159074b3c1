WITH RECURSIVE scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
links AS MATERIALIZED (
    SELECT DISTINCT unnest([source, destination]) AS a, unnest([destination, source]) AS b
    FROM typed WHERE source + destination IS NOT NULL
),
-- Every address keeps taking the least label among its neighbours until no label changes.
spreading AS (
    SELECT DISTINCT a AS address, a AS component, true AS changed FROM links
    UNION ALL
    SELECT own.address, least(own.component, min(other.component)), min(other.component) < own.component
    FROM spreading own JOIN links ON a = own.address JOIN spreading other ON other.address = b
    WHERE EXISTS (FROM spreading WHERE changed) GROUP BY own.address, own.component
),
settled AS (SELECT address, min(component) AS component FROM spreading GROUP BY address)
SELECT *, count(*) OVER (PARTITION BY component) AS hosts FROM settled
