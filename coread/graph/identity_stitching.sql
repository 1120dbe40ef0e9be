WITH RECURSIVE sightings AS (
    SELECT DISTINCT CASE WHEN uid NOT IN ('', '0', '-1') THEN 'u:' || uid END AS account,
                    CASE WHEN appudid NOT IN ('', '0', '-1') THEN 'd:' || appudid END AS device
    FROM events
),
partners AS (SELECT unnest([account, device]) AS node, unnest([device, account]) AS partner FROM sightings),
personal AS (SELECT node FROM partners GROUP BY node HAVING count(partner) <= 10),
kept AS MATERIALIZED (FROM partners WHERE node IN (FROM personal) AND partner IN (FROM personal)),
connected (node, member) AS (
    SELECT node, node FROM partners WHERE node IS NOT NULL
    UNION
    SELECT connected.node, partner FROM connected JOIN kept ON kept.node = member
)
SELECT node, min(member) AS person, count(*) AS n_nodes FROM connected GROUP BY node
