-- Series by total votes.
SELECT series_id, count(*) AS rated_episodes, sum(votes)::BIGINT AS total_votes,
       sum(rating * votes) / sum(votes) AS weighted_rating,
       rank() OVER (ORDER BY sum(votes) DESC) AS audience_rank
FROM (${attested_episodes})
GROUP BY series_id
