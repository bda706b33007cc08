-- Reviews per number of votes.
SELECT vote, votes, count(*) AS n
FROM {{review_votes}}
GROUP BY vote, votes
