-- Star classes against whether a review got votes, empty cells included.
WITH cells AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS stars
    FROM (VALUES ('cool', false), ('cool', true), ('useful', false), ('useful', true)) flags(vote, voted)
)
SELECT vote, voted, stars, count(votes) AS n, n / nullif(sum(n) OVER (PARTITION BY vote, voted), 0) AS share
FROM cells LEFT JOIN (SELECT *, votes <> 0 AS voted FROM {{review_votes}}) USING (vote, voted, stars)
GROUP BY vote, voted, stars
