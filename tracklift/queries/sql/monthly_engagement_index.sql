SELECT *, (streams + 5 * saves + 2 * likes + 8 * shares)::DOUBLE AS engagement_index
FROM (SELECT track_id, month,
             coalesce(sum(streams), 0)::BIGINT AS streams, coalesce(sum(saves), 0)::BIGINT AS saves,
             coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(shares), 0)::BIGINT AS shares
      FROM engagement_history
      GROUP BY track_id, month)
